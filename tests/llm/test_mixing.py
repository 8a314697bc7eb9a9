from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql.functions import lit, xxhash64

from sensorlake.llm import mixing, queries, sql
from tests.llm.support import documents, text, with_conflicting_columns
from tests.support import create_df


def weights(spark, **by_source):
    return create_df(spark, "source string, weight double", by_source.items())


def test_targets_match_sql_and_are_met_to_the_nearest_word(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = {
        row[0]: row[1:] for row in connection.sql(sql.SOURCE_TARGETS).fetchall()
    }
    rows = queries.source_mix(spark, data_dir).collect()
    sampled_words = Counter()
    assert len(rows) == len(expected)
    for row in rows:
        assert (row.size, row.source_size, row.target) == pytest.approx(
            expected[row.doc_id]
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source, row.target] += row.taken
    assert all(
        abs(word_count - target) <= 0.5
        for (_, target), word_count in sampled_words.items()
    )


def test_source_cutoff_across_range_partitions_matches_single_running_sum(spark):
    docs = documents(
        spark, [(i, text(i, 1 + i % 9), "hot" if i % 5 else "cold") for i in range(400)]
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        plan = {
            row.doc_id: row
            for row in mixing.plan_mix(
                docs, weights(spark, hot=2, cold=1), 1.0, 3
            ).collect()
        }
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ordered_rows = [
        plan[row.doc_id]
        for row in docs.orderBy(xxhash64(lit(0), "doc_id", "text")).collect()
    ]
    remaining = {row.source: round(row.target) for row in ordered_rows}
    expected = Counter()
    for row in ordered_rows * 3:
        expected[row.doc_id] += min(row.size, remaining[row.source])
        remaining[row.source] -= min(row.size, remaining[row.source])
    assert {doc_id: row.taken for doc_id, row in plan.items()} == dict(expected)


def test_mix_matches_plan_for_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " \t\n", "a"),
        (3, text(3, 40), "a"),
        (None, text(4, 9), "a"),
    ]
    rows += [
        (5, text(5, 60_000), "b"),
        (6, text(6, 7), None),
        (7, text(7, 5), "unweighted"),
        (8, "", "wordless"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "size", "key", "epoch", "doc", "weight", "target"
    )
    source_weights = create_df(
        spark,
        "source string, weight double",
        [("a", 1), ("b", 1), (None, 1), ("wordless", 5)],
    )
    plan = {
        row.doc_id: row.taken
        for row in mixing.plan_mix(docs, source_weights, 1.5, 2).collect()
    }
    assert plan == {1: 0, 2: 0, 3: 80, None: 18, 5: 89_980, 6: 14, 7: 0, 8: 0}
    epoch_word_counts = defaultdict(list)
    original_texts = {doc_id: value for doc_id, value, _ in rows}
    for row in mixing.mix(docs, source_weights, 1.5, 2).orderBy("epoch").collect():
        assert (
            original_texts[row.doc_id].startswith(row.text)
            and len(row.text.split()) == row.taken
        )
        assert (row["size"], row.doc, row.epoch) == (
            "clash",
            "clash",
            len(epoch_word_counts[row.doc_id]),
        )
        epoch_word_counts[row.doc_id].append(row.taken)
    assert epoch_word_counts == {
        3: [40, 40],
        None: [9, 9],
        5: [60_000, 29_980],
        6: [7, 7],
    }


def test_duplicate_rows_split_word_budget_evenly(spark):
    plan = mixing.plan_mix(
        documents(spark, [(1, text(1, 10))] * 3), weights(spark, web=1), 0.4
    )
    assert [row.taken for row in plan.collect()] == [4, 4, 4]


def test_round_robin_weights_follow_source_order_with_nulls_last(spark):
    docs = documents(
        spark, [(i, "x", source) for i, source in enumerate(["b", None, "é", "B", "b"])]
    )
    assert dict(mixing.assign_round_robin_weights(docs, (3, 1, 2)).collect()) == {
        "B": 3,
        "b": 1,
        "é": 2,
        None: 3,
    }


def test_mix_handles_empty_input(spark):
    docs = documents(spark, [])
    assert (
        mixing.mix(docs, mixing.assign_round_robin_weights(docs, [1])).collect() == []
    )
