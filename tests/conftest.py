import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from sensorlake.model import TABLES
from sensorlake.runtime import start_session
from sensorlake.sources.lake import Lake
from sensorlake.sources.snapshot import Snapshot
from sensorlake.sources.storage import Folder
from tests.examples import WAREHOUSE
from tests.support import write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone far from UTC and with DST, to expose time zone-dependent results."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the snapshots sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def loaded_lake(spark, tmp_path) -> Lake:
    """Return a lake whose warehouse is preloaded with the example sensor network."""
    snapshot = Snapshot(spark, write_snapshot(tmp_path / "snapshot", **WAREHOUSE))
    return snapshot.restore(TABLES, path=str(tmp_path / "lake"))


@pytest.fixture
def stopped_before(monkeypatch):
    """Return a context manager that interrupts a job just before any move to a path containing the given substring."""

    @contextmanager
    def inject_failure(path_substring: str):
        original_move_to = Folder.move_to

        def move_or_raise(source: Folder, target: Folder) -> None:
            if path_substring in target.uri:
                raise InterruptedError("stopped by the test")
            original_move_to(source, target)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "move_to", move_or_raise)
            yield

    return inject_failure


@pytest.fixture
def executed_plans(spark):
    """Return a function that lists the physical plans executed since the test began, including writes inside jobs."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()

    def get_recent_executions(limit: int) -> list:
        listener_bus.waitUntilEmpty()
        executions = status_store.executionsList().takeRight(limit)
        return [executions.apply(i) for i in range(executions.size())]

    baseline_id = max(
        (execution.executionId() for execution in get_recent_executions(1)), default=-1
    )
    return lambda: [
        execution.physicalPlanDescription()
        for execution in get_recent_executions(150)
        if execution.executionId() > baseline_id
    ]


@pytest.fixture
def executed_stages(spark):
    """Return a function that lists the Spark stages executed since the test began, with their metrics."""
    spark_context = spark._jsc.sc()

    def get_recent_stages(limit: int) -> list:
        spark_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            spark_context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .take(limit)
        )
        return [stages.apply(i) for i in range(stages.size())]

    baseline_id = max((stage.stageId() for stage in get_recent_stages(1)), default=-1)
    return lambda: [
        stage for stage in get_recent_stages(300) if stage.stageId() > baseline_id
    ]


@pytest.fixture
def rows_read(executed_stages):
    """Return a function that counts the rows read from files since the test began."""
    return lambda: sum(stage.inputRecords() for stage in executed_stages())
