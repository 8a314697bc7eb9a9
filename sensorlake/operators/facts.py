"""Transformations from clean readings to rows of the two fact tables.

Rows of both tables share a common schema: a `fact_table` label, the three ids and all five measures.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    explode,
    floor,
    lit,
    sha2,
    substring,
    when,
)

from sensorlake.functions.clock import hour_key
from sensorlake.model import FACT_KEY, FACTS, MEASURE_NAMES, TableSpec
from sensorlake.operators.frames import join_skewed_aggregate, union_by_name

FACT_ROW_SCHEMA = {
    "fact_table": "string",
    **dict.fromkeys(FACT_KEY, "bigint"),
    **dict.fromkeys(MEASURE_NAMES, "double"),
}


def hourly_means(clean_readings: DataFrame) -> DataFrame:
    """Compute `reading_count` and the unweighted mean of each measure per file, sensor, location and UTC hour."""
    return (
        clean_readings.withColumn("time_id", hour_key(col("ts")))
        .groupBy("file_name", *FACT_KEY)
        .agg(
            count("*").alias("reading_count"),
            *(avg(name).alias(name) for name in MEASURE_NAMES),
        )
    )


def has_measure(spec: TableSpec) -> Column:
    """Check whether a row has at least one non-null measure of the given fact table."""
    return coalesce(*spec.attributes).isNotNull()


def belongs_to(spec: TableSpec) -> Column:
    """Check whether a row's `fact_table` label matches the given fact table."""
    return col("fact_table") == spec.label


def route_to_fact_tables(hourly: DataFrame) -> DataFrame:
    """Emit a labelled copy of each row per fact table it has a measure for, with the other table's measures null."""
    targets = array(*(when(has_measure(spec), spec.label) for spec in FACTS))
    labelled = hourly.select(explode(targets).alias("fact_table"), "*").filter(
        col("fact_table").isNotNull()
    )
    return labelled.withColumns(
        {
            name: when(belongs_to(spec), col(name))
            for spec in FACTS
            for name in spec.attributes
        }
    )


def union_facts(
    tables: Mapping[TableSpec, DataFrame], extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Union fact tables into the common schema, followed by `extra_cols`."""
    labelled = (
        df.withColumn("fact_table", lit(spec.label)) for spec, df in tables.items()
    )
    return union_by_name(labelled).select(*FACT_ROW_SCHEMA, *extra_cols)


def with_orphan_reason(
    facts: DataFrame, dimensions: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Check foreign keys and add a `reason`, such as 'no_sensor', for the first dimension missing the row's id."""
    joined = facts
    for spec, dim_df in dimensions.items():
        joined = joined.join(
            dim_df.select(*spec.key, lit(True).alias(f"has_{spec.label}")),
            list(spec.key),
            "left",
        )
    reason = coalesce(
        *(
            when(col(f"has_{spec.label}").isNull(), f"no_{spec.label}")
            for spec in dimensions
        )
    )
    return joined.select(*facts.columns, reason.alias("reason"))


def outer_join_facts(particles: DataFrame, climate: DataFrame) -> DataFrame:
    """Join particle and climate facts on location and hour, keeping unmatched rows from both sides.

    This full outer join is written as a left join plus an anti join, because adaptive query execution (AQE) can split
    skewed partitions for those join types but not for a full outer join.
    """
    join_keys = ["location_id", "time_id"]
    particles = particles.withColumnRenamed("sensor_id", "particle_sensor_id")
    climate = climate.withColumnRenamed("sensor_id", "climate_sensor_id")
    unmatched_climate = join_skewed_aggregate(
        climate, particles.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return union_by_name(
        [particles.join(climate, join_keys, "left"), unmatched_climate]
    )


def compute_fingerprints(
    facts: DataFrame, spec: TableSpec, group_cols: Sequence[str]
) -> DataFrame:
    """Compute a `row_count` and an order-independent `fingerprint` for each group of a fact table.

    Each row is hashed to a 60-bit integer using the SHA-256 of its ids and its measures floored to millionths. The
    fingerprint is the SHA-256 of the row count and the exact sum of those hashes.
    """
    measures = (
        coalesce(floor(col(name) * 1e6).cast("string"), lit("null"))
        for name in spec.attributes
    )
    digest = sha2(concat_ws("|", *FACT_KEY, *measures), 256)
    row_hash = (
        conv(substring(digest, 1, 15), 16, 10).cast("bigint").cast("decimal(28,0)")
    )
    # Project the hash first, because a decimal sum evaluates its argument twice per row.
    row_hashes = facts.select(*group_cols, row_hash.alias("number"))
    sums = row_hashes.groupBy(*group_cols).agg(
        count("*").alias("row_count"), F.sum("number").alias("total")
    )
    return sums.select(
        *group_cols,
        "row_count",
        sha2(concat_ws(":", "row_count", "total"), 256).alias("fingerprint"),
    )
