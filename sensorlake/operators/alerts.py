"""Alert detection with hysteresis, and sessionization, using window functions over ordered readings."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lag,
    last,
    lit,
    when,
)

from sensorlake.operators.sequences import SLICE_WIDTH, build_slice_windows


@dataclass(frozen=True)
class AlertRule:
    """An alert opens on the last of `streak` consecutive values above `high` and closes on a value at or below `low`."""

    high: float = 50.0
    low: float = 35.0
    streak: int = 3

    def clears(self) -> Column:
        """Return whether the row's value closes an open alert."""
        return col("p_1") <= self.low

    def completes_streak(self, window: WindowSpec) -> Column:
        """Return whether the current row and the previous `streak - 1` rows all exceed `high`."""
        values = [
            col("p_1"),
            *(
                lag("p_1", offset, self.high).over(window)
                for offset in range(1, self.streak)
            ),
        ]
        return reduce(and_, (value > self.high for value in values))


def find_alerts(
    instants: DataFrame, rule: AlertRule, width: timedelta = SLICE_WIDTH
) -> DataFrame:
    """Detect alerts (sensor_id, opened_ts, closed_ts, peak_p_1) in deduplicated readings (sensor_id, ts, p_1).

    A clearing value resets the alert state, so the readings up to each one form a segment with at most one alert.
    Segments within a time slice are evaluated per slice. Those that cross slice boundaries are pre-aggregated to a few
    summary rows per slice, so no task has to sort all of a sensor's readings.
    """
    sliced_df, slice_window, full_slice_window = build_slice_windows(
        instants, ["sensor_id"], width
    )
    row_number = F.row_number().over(slice_window)
    flagged_df = sliced_df.withColumns(
        {
            "triggers": rule.completes_streak(slice_window),
            "follows_cut": row_number < rule.streak,
            "precedes_cut": count("*").over(full_slice_window) - row_number + 1
            < rule.streak,
            "clearings": count_if(rule.clears()).over(full_slice_window),
        }
    )
    is_interior = col("segment").between(1, col("clearings") - 1)
    keep_unaggregated = col("follows_cut") | col("precedes_cut") | rule.clears()
    summaries_df = (
        _with_alert_state(flagged_df, slice_window, rule)
        .withColumn("own_ts", when(keep_unaggregated, col("ts")))
        .groupBy(
            "sensor_id",
            "slice",
            "segment",
            "clearings",
            "is_open",
            "follows_cut",
            "own_ts",
        )
        .agg(
            F.min("ts").alias("ts"),
            F.max("p_1").alias("p_1"),
            bool_or("triggers").alias("triggers"),
        )
        .select(
            "sensor_id",
            when(is_interior, col("slice")).alias("part"),
            "ts",
            "p_1",
            "triggers",
            "follows_cut",
        )
    )

    summary_window = Window.partitionBy("sensor_id", "part").orderBy("ts")
    triggers = col("triggers") | (
        col("follows_cut") & rule.completes_streak(summary_window)
    )
    alerts_df = (
        _with_alert_state(
            summaries_df.withColumn("triggers", triggers), summary_window, rule
        )
        .groupBy("sensor_id", "part", "segment")
        .agg(
            F.min(when(col("is_open"), col("ts"))).alias("opened_ts"),
            F.max(when(rule.clears(), col("ts"))).alias("closed_ts"),
            F.max(when(col("is_open"), col("p_1"))).alias("peak_p_1"),
        )
    )
    return alerts_df.dropna(subset="opened_ts").drop("part", "segment")


def merge_sessions(intervals_df: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge a sensor's intervals (sensor_id, start_ts, end_ts, reading_count) that overlap or are within `max_gap`."""
    sensor_window = Window.partitionBy("sensor_id").orderBy("start_ts", "end_ts")
    max_previous_end = F.max("end_ts").over(
        sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = intervals_df.withColumn(
        "follows_silence", col("start_ts") - max_previous_end > lit(max_gap)
    )
    return (
        flagged_df.withColumn(
            "session", count_if("follows_silence").over(sensor_window)
        )
        .groupBy("sensor_id", "session")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("reading_count").alias("reading_count"),
        )
        .drop("session")
    )


def _with_alert_state(df: DataFrame, window: WindowSpec, rule: AlertRule) -> DataFrame:
    """Add each row's `segment` number and an `is_open` flag holding the alert state after that row."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    event = when(rule.clears(), False).when(col("triggers"), True)
    return df.withColumns(
        {
            "segment": count_if(rule.clears()).over(running_window)
            - rule.clears().cast("int"),
            "is_open": coalesce(
                last(event, ignorenulls=True).over(running_window), lit(False)
            ),
        }
    )
