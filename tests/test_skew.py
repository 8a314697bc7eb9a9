"""Check that a hot key with a third of the rows is split across tasks and that broadcasts depend on a row count."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, when, xxhash64

from sensorlake.operators.facts import outer_join_facts
from sensorlake.operators.frames import (
    first_per_key,
    join_skewed_aggregate,
    filter_new_keys,
    with_columns_evaluated_once,
)
from sensorlake.runtime import BROADCAST_ROW_LIMIT, broadcast_if_small, settings

# Lower the thresholds so small test tables are planned like large ones. forceOptimizeSkewedJoin uses Spark's default.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def rows(spark):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    with settings(spark, LARGE_SCALE_CONF):
        yield spark.range(0, 60_000, numPartitions=8).select(
            skewed_key.alias("key"), xxhash64("id").alias("value")
        )


def get_final_plan(df) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def test_aggregate_join_splits_skewed_partitions(rows):
    aggregate_df = rows.groupBy("key").agg(F.max("value").alias("highest"))
    assert "skew=true" in get_final_plan(
        join_skewed_aggregate(rows, aggregate_df, ["key"])
    )


def test_fact_outer_join_splits_skewed_location_hour(rows):
    particles_df = rows.toDF("location_id", "sensor_id").withColumn(
        "time_id", col("location_id") % 2
    )
    assert "skew=true" in get_final_plan(
        outer_join_facts(particles_df, particles_df.filter("sensor_id % 10000 = 0"))
    )


def test_first_per_key_partially_deduplicates_before_shuffle(spark, rows):
    plan = get_final_plan(
        filter_new_keys(
            first_per_key(rows, ["key"], ["value"]),
            spark.range(10).toDF("key"),
            ["key"],
        )
    )
    map_side_plan = plan.partition("row_number(), 1, Partial")[2].partition("Range")[0]
    assert map_side_plan and "Exchange" not in map_side_plan


@pytest.mark.parametrize("count", [BROADCAST_ROW_LIMIT, BROADCAST_ROW_LIMIT + 1])
def test_broadcasts_only_within_row_limit(spark, rows, count):
    plan = get_final_plan(
        rows.join(broadcast_if_small(spark.range(10).toDF("key"), count), "key")
    )
    assert ("BroadcastHashJoin" in plan) == (count <= BROADCAST_ROW_LIMIT)


def test_computed_column_is_not_inlined_into_filters(rows):
    hashed_df = with_columns_evaluated_once(
        rows, {"digest": sha2(col("value").cast("string"), 256)}
    )
    assert (
        get_final_plan(hashed_df.filter(col("digest").between("0", "01"))).count("sha2")
        == 1
    )
