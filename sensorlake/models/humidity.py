"""Model the effect of humidity and temperature on particle sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    sqrt,
    when,
)

from sensorlake.analytics.common import filter_outdoor_facts
from sensorlake.model import FACT_KEY
from sensorlake.operators.frames import join_skewed_aggregate
from sensorlake.runtime import broadcast_if_small, materialize, pin
from sensorlake.star import StarSchema

# Tolerances for constant and collinear predictors. A variance or 1 - correlation^2 below these is only rounding error.
_MIN_VARIANCE = 1e-18
_MIN_INDEPENDENCE = 1e-10


def observations(star: StarSchema) -> DataFrame:
    """Enrich non-null outdoor p_1 facts with sensor_type and mean outdoor humidity and temperature per location-hour."""
    climate_df = (
        filter_outdoor_facts(star.temperature, star)
        .groupBy("location_id", "time_id")
        .agg(avg("humidity").alias("humidity"), avg("temperature").alias("temperature"))
    )
    sensor_types_df = star.sensors.filter(~col("is_indoor")).select(
        "sensor_id", "sensor_type"
    )
    particles_df = star.concentration.filter(col("p_1").isNotNull()).join(
        sensor_types_df, "sensor_id"
    )
    return join_skewed_aggregate(
        particles_df, climate_df, ["location_id", "time_id"], "left"
    )


def fit_humidity_effect(observations_df: DataFrame, min_rows: int) -> DataFrame:
    """Per sensor type, the least-squares fit of log(1 + p_1) on humidity and temperature; null where it is not unique.

    With two predictors the solution is a formula in the covariances, so one aggregation fits all types at once.
    """
    training_df = observations_df.dropna(subset=["humidity", "temperature"]).select(
        "sensor_type",
        col("humidity").alias("h"),
        col("temperature").alias("t"),
        log1p("p_1").alias("y"),
    )
    covariance_pairs = ("hh", "ht", "hy", "tt", "ty", "yy")
    moments_df = training_df.groupBy("sensor_type").agg(
        count("*").alias("row_count"),
        *(avg(name).alias(name) for name in "hty"),
        *(covar_pop(*pair).alias(pair) for pair in covariance_pairs),
    )
    hh, ht, hy, tt, ty, yy = map(col, covariance_pairs)
    determinant = hh * tt - ht * ht
    is_full_rank = (least(hh, tt) > _MIN_VARIANCE) & (
        determinant > _MIN_INDEPENDENCE * hh * tt
    )
    humidity_slope = when(is_full_rank, (hy * tt - ty * ht) / determinant)
    temperature_slope = when(is_full_rank, (ty * hh - hy * ht) / determinant)
    return moments_df.filter(col("row_count") >= min_rows).select(
        "sensor_type",
        "row_count",
        (col("y") - humidity_slope * col("h") - temperature_slope * col("t")).alias(
            "intercept"
        ),
        humidity_slope.alias("humidity_slope"),
        temperature_slope.alias("temperature_slope"),
        sqrt(F.abs(yy - humidity_slope * hy - temperature_slope * ty)).alias(
            "rms_error"
        ),
    )


def correct_for_humidity(
    star: StarSchema, humidity_threshold: float, min_rows: int
) -> DataFrame:
    """Correct each outdoor p_1 for the fitted effect of humidity above `humidity_threshold`.

    A value is unchanged if humidity is null or at most the threshold, or its sensor type has no positive humidity slope.
    """
    observations_df = materialize(
        observations(star).select(
            *FACT_KEY, "sensor_type", "p_1", "humidity", "temperature"
        )
    )
    positive_slopes_df = fit_humidity_effect(observations_df, min_rows).filter(
        "humidity_slope > 0"
    )
    slopes_df = pin(positive_slopes_df.select("sensor_type", "humidity_slope"))
    bias = col("humidity_slope") * (col("humidity") - humidity_threshold)
    corrected = greatest(expm1(log1p("p_1") - bias), lit(0.0))
    return observations_df.join(
        broadcast_if_small(slopes_df, slopes_df.count()), "sensor_type", "left"
    ).select(
        *FACT_KEY,
        "humidity",
        "p_1",
        when(bias > 0, corrected).otherwise(col("p_1")).alias("corrected_p_1"),
    )
