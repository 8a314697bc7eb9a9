"""Streaming source for raw readings, and helpers to replay them from a table."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from sensorlake.functions.clock import timestamp_literal
from sensorlake.model import RAW_READING_SCHEMA, to_ddl
from sensorlake.streaming.base import ReadingJob

# Sample size for choosing split points between batches. The choice of split points does not affect results.
_SPLIT_POINT_CANDIDATES = 1000


def reading_stream(
    spark: SparkSession, input_path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream raw readings from the Parquet files that arrive in `input_path`, oldest file first."""
    reader = spark.readStream.schema(to_ddl(RAW_READING_SCHEMA))
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    ).parquet(input_path)


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_splits: int
) -> Iterator[DataFrame]:
    """Split `df` into up to `num_splits` consecutive ranges of a non-null string or timestamp column.

    Rows with equal values stay in the same split.
    """
    sampled_values = sorted(
        row[0]
        for row in df.select(arrival_col)
        .distinct()
        .orderBy(xxhash64(arrival_col))
        .take(_SPLIT_POINT_CANDIDATES)
    )
    split_points = [
        sampled_values[index]
        for index in sorted(
            {len(sampled_values) * i // num_splits for i in range(num_splits)} - {0}
        )
    ]
    bounds = [
        lit(value) if isinstance(value, str) else timestamp_literal(value)
        for value in split_points
    ]
    for start, end in pairwise([None, *bounds, None]):
        split_df = df if start is None else df.filter(col(arrival_col) >= start)
        yield split_df if end is None else split_df.filter(col(arrival_col) < end)


def replay_readings(
    readings_df: DataFrame, job: ReadingJob, num_batches: int
) -> DataFrame:
    """Backfill a new job by replaying stored readings in staged_at order, and return its result.

    The job stops after each batch and resumes from its checkpoint, as it does in scheduled runs.
    """
    input_path = f"{job.path}/inbox"
    for batch_df in split_by_arrival(readings_df, "staged_at", num_batches):
        batch_df.write.mode("append").parquet(input_path)
        job.run(reading_stream(job.spark, input_path))
    return job.result()
