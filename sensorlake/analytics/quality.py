"""Data quality and completeness metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bool_or, col, count, count_if, lit

from sensorlake.analytics.network import sensor_days
from sensorlake.functions import bits
from sensorlake.functions.text import file_name
from sensorlake.operators import cleaning
from sensorlake.operators.frames import union_by_name
from sensorlake.operators.links import extract_links, parse_sensor_days
from sensorlake.star import StarSchema


def reading_quality(raw_df: DataFrame, late_threshold: timedelta) -> DataFrame:
    """Count clean, rejected (by reason), duplicate, late and future-dated readings per staging day and sensor type."""
    delay = col("staged_at") - col("ts")
    validated_df = cleaning.with_parsed_measures(raw_df).withColumn(
        "reason", cleaning.first_validation_error()["reason"]
    )
    outcomes = {
        "clean": col("reason").isNull(),
        **{reason: col("reason") == reason for reason in cleaning.REASONS},
    }
    timing_checks = {
        "late": delay >= lit(late_threshold),
        "from_future": col("ts") > col("staged_at"),
    }
    staged_day = col("staged_at").cast("date").alias("staged_day")
    block_counts_df = validated_df.groupBy(
        staged_day, "sensor_type", "file_name", bits.block("line_no")
    ).agg(
        count("*").alias("row_count"),
        bit_count(bits.collect("line_no")).alias("lines"),
        *(
            count_if(condition).alias(name)
            for name, condition in {**outcomes, **timing_checks}.items()
        ),
    )
    return block_counts_df.groupBy("staged_day", "sensor_type").agg(
        *(F.sum(name).alias(name) for name in ("row_count", *outcomes)),
        (F.sum("clean") / F.sum("row_count")).alias("clean_share"),
        (F.sum("row_count") - F.sum("lines")).alias("repeated"),
        *(F.sum(name).alias(name) for name in timing_checks),
    )


def reconcile(
    pages_df: DataFrame, pending_files_df: DataFrame, star: StarSchema
) -> DataFrame:
    """Reconcile the archive listing with staging and the warehouse, counting sensors by load status per day."""
    sensor_days_by_source = {
        "offered": parse_sensor_days(
            extract_links(pages_df.select("html")), col("href")
        ),
        "staged": parse_sensor_days(pending_files_df, file_name(col("file_name"))),
        "stored": sensor_days(star),
    }
    source_flags_df = (
        union_by_name(
            df.withColumn("source", lit(source))
            for source, df in sensor_days_by_source.items()
        )
        .groupBy("day", "sensor_id")
        .agg(
            *(
                bool_or(col("source") == source).alias(source)
                for source in sensor_days_by_source
            )
        )
    )
    is_listed, is_staged, is_loaded = map(col, sensor_days_by_source)
    return (
        source_flags_df.filter(is_listed | is_loaded)
        .groupBy("day")
        .agg(
            count_if(is_listed).alias("listed"),
            count_if(is_listed & is_loaded).alias("loaded"),
            count_if(is_listed & ~is_loaded & is_staged).alias("waiting"),
            count_if(is_listed & ~is_loaded & ~is_staged).alias("missing"),
            count_if(~is_listed).alias("unlisted"),
        )
    )
