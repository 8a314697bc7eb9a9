from concurrent.futures import ThreadPoolExecutor

import pytest

from sensorlake.queries import catalog, sql
from tests.support import assert_matches_sql

QUERIES = {name: query for name, query in catalog().items() if sql.has_statement(name)}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected queries concurrently, since a single query on small tables leaves most cores idle."""

    def check_query(name: str) -> None:
        result_df = QUERIES[name](spark, data_dir)
        assert_matches_sql(result_df, name, data_dir)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not any(
            node in plan
            for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(check_query, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
