"""Order-dependent time series operations that avoid sorting an entire series in one task.

Each series is partitioned into time slices that are processed independently. Only the boundary rows of each slice go
through a series-wide window, so that window's size is bounded by the time range rather than the number of readings.
In this module, a series is the set of rows sharing the same `keys`, ordered by `ts`, which must be unique within it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from sensorlake.functions.clock import time_bucket
from sensorlake.operators.frames import union_by_name
from sensorlake.runtime import pin

SLICE_WIDTH = timedelta(hours=6)


def with_time_slice(df: DataFrame, width: timedelta = SLICE_WIDTH) -> DataFrame:
    """Add a `slice` column with each row's time bucket."""
    return df.withColumn("slice", time_bucket(col("ts"), width))


def build_slice_windows(
    df: DataFrame, keys: Sequence[str], width: timedelta
) -> tuple[DataFrame, WindowSpec, WindowSpec]:
    """Return `df` with a `slice` column, a per-slice window ordered by `ts`, and that window with an unbounded frame.

    An existing `slice` from `with_time_slice` is reused to avoid a shuffle if the data is already partitioned by it.
    """
    window = Window.partitionBy(*keys, "slice").orderBy("ts")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        (df if "slice" in df.columns else with_time_slice(df, width)),
        window,
        full_window,
    )


def with_centred_window_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    radius: int,
    width: timedelta = SLICE_WIDTH,
) -> DataFrame:
    """Return rows with `radius` neighbours on each side, with the centred window's non-null values in `surroundings`."""

    def collect_window_values(spec: WindowSpec) -> Column:
        preceding = (
            lag(value_col, offset).over(spec) for offset in range(radius, 0, -1)
        )
        following = (
            lead(value_col, offset).over(spec) for offset in range(1, radius + 1)
        )
        return array(*preceding, value_col, *following)

    sliced, window, full_window = build_slice_windows(df, keys, width)
    row_number = F.row_number().over(window)
    with_margin = sliced.withColumn(
        "margin", least(row_number - 1, count("*").over(full_window) - row_number)
    )
    interior = with_margin.withColumn(
        "surroundings", collect_window_values(window)
    ).filter(col("margin") >= radius)
    boundary = (
        with_margin.filter(col("margin") < 2 * radius)
        .withColumn(
            "surroundings",
            collect_window_values(Window.partitionBy(*keys).orderBy("ts")),
        )
        .filter(col("margin") < radius)
        .filter(
            get("surroundings", 0).isNotNull()
            & get("surroundings", 2 * radius).isNotNull()
        )
    )
    return interior.unionByName(boundary).drop("slice", "margin")


def find_long_runs(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    min_length: int,
    min_span: timedelta,
    width: timedelta = SLICE_WIDTH,
) -> DataFrame:
    """Return maximal equal-value runs that meet `min_length` and `min_span`: keys, value, first_ts, last_ts, length."""
    is_long = (col("length") >= min_length) & (
        col("last_ts") - col("first_ts") >= lit(min_span)
    )
    segments = _pieces(df, keys, value_col, width).filter(
        _is_slice_boundary() | is_long
    )
    runs = (
        _number_runs(segments, keys, value_col)
        .groupBy(*keys, "run_no", value_col)
        .agg(*_run_aggregates())
    )
    return runs.filter(is_long).drop("run_no")


def find_all_runs(
    df: DataFrame, keys: Sequence[str], value_col: str, width: timedelta = SLICE_WIDTH
) -> DataFrame:
    """Return all maximal equal-value runs: keys, run_no (1-based), value, first_ts, last_ts, length, next_ts."""
    segments = pin(_pieces(df, keys, value_col, width))
    next_ts = coalesce(
        "next_ts", lead("first_ts").over(Window.partitionBy(*keys).orderBy("first_ts"))
    )
    boundary = _number_runs(
        segments.filter(_is_slice_boundary()), keys, value_col
    ).withColumn("next_ts", next_ts)
    merged_runs = boundary.groupBy(*keys, "run_no", value_col).agg(
        *_run_aggregates(), max_by("next_ts", "first_ts").alias("next_ts")
    )
    slice_offsets = boundary.filter(col("piece_no") == 1).select(
        *keys, "slice", "run_no"
    )
    interior = segments.filter(~_is_slice_boundary()).join(
        slice_offsets, [*keys, "slice"]
    )
    interior_runs = interior.withColumn("run_no", col("run_no") + col("piece_no") - 1)
    return merged_runs.unionByName(interior_runs.select(*merged_runs.columns))


def as_of_join(
    df: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Add the latest `value_col` from `series` at most `tolerance` before each row's `ts`, plus its `<value_col>_ts`.

    `df` may contain duplicate timestamps: the lookup runs once per distinct key and timestamp. Values near the end of
    a slice are replicated into the next one so that slices can be processed independently.
    """
    width = 4 * max(tolerance, timedelta(minutes=15))
    ts = col("ts")
    lookup_keys, slice_window, _ = build_slice_windows(
        df.select(*keys, "ts").distinct(), keys, width
    )
    candidates = series.select(
        *keys,
        "ts",
        struct(value_col, ts.alias(f"{value_col}_ts")).alias("offer"),
        explode(
            sequence(time_bucket(ts, width), time_bucket(ts + lit(tolerance), width))
        ).alias("slice"),
    )
    latest = (
        union_by_name([lookup_keys, candidates])
        .withColumn("latest", last("offer", ignorenulls=True).over(slice_window))
        .filter(
            col("offer").isNull()
            & (ts - col(f"latest.{value_col}_ts") <= lit(tolerance))
        )
        .select(*keys, "ts", "latest.*")
    )
    return df.join(latest, [*keys, "ts"], "left").select(
        *df.columns, value_col, f"{value_col}_ts"
    )


def _pieces(
    df: DataFrame, keys: Sequence[str], value_col: str, width: timedelta
) -> DataFrame:
    """Return the run segments in each slice, numbered by `piece_no`. `next_ts` is null for a slice's last segment."""
    sliced, window, full_window = build_slice_windows(df, keys, width)
    segment_starts = sliced.select(
        *keys,
        "slice",
        "ts",
        value_col,
        F.row_number().over(window).alias("place"),
        lag(value_col).over(window).alias("previous_value"),
        lag("ts").over(window).alias("previous_ts"),
        count("*").over(full_window).alias("slice_size"),
        F.max("ts").over(full_window).alias("slice_end"),
    ).filter(~col(value_col).eqNullSafe(col("previous_value")))
    return segment_starts.select(
        *keys,
        "slice",
        value_col,
        F.row_number().over(window).alias("piece_no"),
        col("ts").alias("first_ts"),
        coalesce(lead("previous_ts").over(window), "slice_end").alias("last_ts"),
        lead("ts").over(window).alias("next_ts"),
        (
            coalesce(lead("place").over(window), col("slice_size") + 1) - col("place")
        ).alias("length"),
    )


def _is_slice_boundary() -> Column:
    return (col("piece_no") == 1) | col("next_ts").isNull()


def _number_runs(segments: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add a series-wide `run_no` to `segments`, which must include the first and last segment of every slice."""
    window = Window.partitionBy(*keys).orderBy("first_ts")
    continues_run = col(value_col).eqNullSafe(lag(value_col).over(window))
    segment_delta = col("piece_no") - lag("piece_no").over(window)
    increment = (
        when(col("piece_no") > 1, segment_delta).when(continues_run, 0).otherwise(1)
    )
    return (
        segments.withColumn("step", increment)
        .withColumn("run_no", F.sum("step").over(window))
        .drop("step")
    )


def _run_aggregates() -> list[Column]:
    return [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("length").alias("length"),
    ]
