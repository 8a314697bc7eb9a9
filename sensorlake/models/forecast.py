"""One-hour-ahead p_1 forecasts for outdoor sensors."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, hour, lag, lit, log1p, when

from sensorlake.analytics.common import SERIES, outdoor_p_1, join_time_dimension
from sensorlake.functions.clock import local_time, timestamp_literal
from sensorlake.model import CONCENTRATION
from sensorlake.models.linear import fit_ridge, log_level_to_p_1
from sensorlake.runtime import hint_hash_join, materialize, task_count_for
from sensorlake.star import StarSchema

FEATURES = ("two_hours_ago", "three_hours_ago", "past_day", "usual_step")
# Smoothing prior: shrink a sensor's `usual_step` toward 0 by adding this many days with zero change.
_PRIOR_DAYS = 3


def forecast_next_hour(star: StarSchema, test_start: datetime) -> DataFrame:
    """Train on the hours before `test_start` and forecast each remaining hour whose previous hour has a measurement.

    The target is the hour-over-hour change in log(1 + p_1). The features capture mean reversion toward recent values
    and the series' average change at the same local hour.
    """
    features_df = materialize(_build_hourly_features(star))
    is_test = col("ts") >= timestamp_literal(test_start)
    model = fit_ridge(features_df.filter(~is_test), FEATURES, col("step"), by=lit(0))[0]
    predicted = log_level_to_p_1(log1p("previous_p_1") + model.predict())
    return features_df.filter(is_test).select(
        *SERIES, "ts", "actual_p_1", "previous_p_1", predicted.alias("predicted_p_1")
    )


def _build_hourly_features(star: StarSchema) -> DataFrame:
    """Build features for each hour that follows a measured hour. Windows exclude the current hour to avoid leakage."""
    series_window = Window.partitionBy(*SERIES).orderBy("time_id")
    same_hour_window = (
        Window.partitionBy(*SERIES, "local_hour")
        .orderBy("time_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def lag_hours(col_name: str, hours: int) -> Column:
        is_contiguous = (
            lag("time_id", hours).over(series_window) == col("time_id") - hours
        )
        return when(is_contiguous, lag(col_name, hours).over(series_window))

    def diff_from_previous(level: Column) -> Column:
        return coalesce(level - lag_hours("level", 1), lit(0.0))

    timezones_df = hint_hash_join(star.locations.select("location_id", "timezone"))
    facts_df = join_time_dimension(outdoor_p_1(star), star, "ts").join(
        timezones_df, "location_id"
    )
    num_partitions = task_count_for(facts_df.sparkSession, star[CONCENTRATION].count())
    local_hour = hour(local_time(col("ts"), col("timezone")))
    # Repartition explicitly, or Spark would reuse the shuffle join's location partitioning, which can be badly skewed.
    series_df = facts_df.withColumn("local_hour", local_hour).repartition(
        num_partitions, *SERIES
    )
    lagged_df = series_df.withColumn("level", log1p("p_1")).select(
        *SERIES,
        "time_id",
        "ts",
        "local_hour",
        col("p_1").alias("actual_p_1"),
        lag_hours("p_1", 1).alias("previous_p_1"),
        (col("level") - lag_hours("level", 1)).alias("step"),
        diff_from_previous(lag_hours("level", 2)).alias("two_hours_ago"),
        diff_from_previous(lag_hours("level", 3)).alias("three_hours_ago"),
        diff_from_previous(
            avg("level").over(series_window.rangeBetween(-24, -1))
        ).alias("past_day"),
    )
    avg_step = coalesce(F.sum("step").over(same_hour_window), lit(0.0)) / (
        count("*").over(same_hour_window) + _PRIOR_DAYS
    )
    return (
        lagged_df.filter(col("step").isNotNull())
        .withColumn("usual_step", avg_step)
        .drop("time_id", "local_hour")
    )
