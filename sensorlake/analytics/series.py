"""Time series analytics for particle concentrations.

Windows over facts are partitioned by series. A series has at most one row per hour, which bounds the partition size.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    year,
)

from sensorlake.analytics.common import (
    PARTICLES,
    SERIES,
    location_levels,
    join_time_dimension,
)
from sensorlake.functions.clock import hour_start, local_time
from sensorlake.operators.cleaning import READING_KEYS, clean_readings_for_measures
from sensorlake.operators.sequences import as_of_join
from sensorlake.star import StarSchema


def limit_exceedance_days(star: StarSchema, limit: float, min_hours: int) -> DataFrame:
    """Count valid days, and those with a mean p_1 above `limit`, per location and local year.

    A local day is valid if it has at least `min_hours` hours of data.
    """
    hourly_df = location_levels(star, "ts").join(
        star.locations.select("location_id", "timezone"), "location_id"
    )
    local_day = local_time(col("ts"), col("timezone")).cast("date")
    daily_df = hourly_df.groupBy("location_id", local_day.alias("day")).agg(
        count("*").alias("hours"), avg("p_1").alias("p_1")
    )
    return (
        daily_df.filter(col("hours") >= min_hours)
        .groupBy("location_id", year("day").alias("local_year"))
        .agg(
            count("*").alias("valid_days"),
            count_if(col("p_1") > limit).alias("exceedance_days"),
            F.max("p_1").alias("max_daily_mean"),
        )
    )


def rolling_means(star: StarSchema, window_hours: int) -> DataFrame:
    """Compute rolling particle means per series over the last `window_hours` hours, including the current hour."""
    series_window = Window.partitionBy(*SERIES).orderBy("time_id")

    def rolling_total(agg_expr: Column) -> Column:
        """Subtract two running totals, because Spark would recompute a sliding frame for every row."""
        current, lagged = (
            agg_expr.over(series_window.rangeBetween(Window.unboundedPreceding, end))
            for end in (0, -window_hours)
        )
        return current - coalesce(lagged, lit(0))

    return join_time_dimension(star.concentration, star, "ts").select(
        *SERIES,
        "ts",
        rolling_total(count("*")).alias("hour_count"),
        *(
            try_divide(rolling_total(F.sum(name)), rolling_total(count(name))).alias(
                f"mean_{name}"
            )
            for name in PARTICLES
        ),
    )


def pollution_episodes(star: StarSchema, threshold: float, min_hours: int) -> DataFrame:
    """Find runs of at least `min_hours` consecutive hours in which a location's outdoor p_1 exceeded `threshold`."""
    exceedances_df = location_levels(star, "time_id").filter(col("p_1") > threshold)
    # Gaps and islands: time_id minus the row number is constant across consecutive hours.
    island_id = col("time_id") - row_number().over(
        Window.partitionBy("location_id").orderBy("time_id")
    )
    episodes_df = (
        exceedances_df.withColumn("stretch", island_id)
        .groupBy("location_id", "stretch")
        .agg(
            hour_start(F.min("time_id")).alias("start_ts"),
            hour_start(F.max("time_id") + 1).alias("end_ts"),
            count("*").alias("hour_count"),
            avg("p_1").alias("mean_p_1"),
            F.max("p_1").alias("peak_p_1"),
        )
    )
    return episodes_df.filter(col("hour_count") >= min_hours).drop("stretch")


def fill_hourly_gaps(star: StarSchema, max_gap_hours: int) -> DataFrame:
    """Return hourly p_1 per series, filling gaps of up to `max_gap_hours` by linear interpolation."""
    series_window = Window.partitionBy(*SERIES).orderBy("time_id")
    observed_df = join_time_dimension(
        star.concentration.filter(col("p_1").isNotNull()), star
    ).withColumns(
        {
            "distance": lead("time_id").over(series_window) - col("time_id"),
            "following": lead("p_1").over(series_window),
        }
    )
    hours_to_fill = when(
        col("distance") <= max_gap_hours + 1, col("distance") - 1
    ).otherwise(0)
    step, value = col("step"), col("p_1")
    interpolated = value + (col("following") - value) * step / col("distance")
    return observed_df.withColumn(
        "step", explode(sequence(lit(0), hours_to_fill))
    ).select(
        *SERIES,
        hour_start(col("time_id") + step).alias("ts"),
        when(step == 0, value).otherwise(interpolated).alias("p_1"),
        (step > 0).alias("is_filled"),
    )


def with_latest_humidity(raw_df: DataFrame, tolerance: timedelta) -> DataFrame:
    """As-of join each clean particle reading to the latest clean `humidity` at its location, within `tolerance`.

    Ties between humidity readings with the same timestamp are broken by lowest sensor ID, file name and line number.
    """
    particles_df = clean_readings_for_measures(raw_df, "p_1").select(
        "file_name", "line_no", *READING_KEYS, "p_1"
    )
    first_humidity = F.min(struct("sensor_id", "file_name", "line_no", "humidity"))[
        "humidity"
    ]
    humidity_df = (
        clean_readings_for_measures(raw_df, "humidity")
        .groupBy("location_id", "ts")
        .agg(first_humidity.alias("humidity"))
    )
    return as_of_join(particles_df, humidity_df, ["location_id"], "humidity", tolerance)
