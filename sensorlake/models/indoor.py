"""Classify sensors as indoor or outdoor from their temperature and humidity time series."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    covar_pop,
    exp,
    lit,
    log,
    stddev_pop,
)

from sensorlake.analytics.common import REGION, regions
from sensorlake.models.linear import NUM_FOLDS, LinearModel, assign_fold, select_by_fold
from sensorlake.operators.frames import join_skewed_aggregate
from sensorlake.runtime import pin, run_concurrently
from sensorlake.star import StarSchema

FEATURES = ("warmth", "excess_warmth", "excess_dampness", "calmness", "coupling")
_REGION_DEGREES = 4


def indoor_scores(star: StarSchema, min_hours: int) -> DataFrame:
    """Return each climate sensor's stored `is_indoor` flag, cross-validation fold and out-of-fold `indoor_score`.

    A high score for a sensor flagged as outdoor suggests that its file name is missing 'indoor'.
    """
    sensors_df = pin(
        _build_features(star, min_hours)
        .join(star.sensors, "sensor_id")
        .withColumn("fold", assign_fold("sensor_id"))
    )
    label_counts = sensors_df.groupBy("fold", "is_indoor").count().collect()

    def fit_fold(held_out_fold: int) -> LinearModel:
        indoor_count = sum(
            count
            for fold, is_indoor, count in label_counts
            if fold != held_out_fold and is_indoor
        )
        outdoor_count = sum(
            count
            for fold, is_indoor, count in label_counts
            if fold != held_out_fold and not is_indoor
        )
        if not (indoor_count and outdoor_count):
            return LinearModel(
                intercept=math.log((indoor_count + 1) / (outdoor_count + 1))
            )
        training_df = sensors_df.filter(col("fold") != held_out_fold).select(
            array_to_vector(array(*FEATURES)).alias("features"),
            col("is_indoor").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=0.02, tol=1e-4).fit(training_df)
        return LinearModel(
            model.intercept, dict(zip(FEATURES, model.coefficients.toArray().tolist()))
        )

    models = run_concurrently(
        sensors_df.sparkSession, *(partial(fit_fold, fold) for fold in range(NUM_FOLDS))
    )
    log_odds = select_by_fold([model.predict() for model in models])
    return sensors_df.select(
        "sensor_id",
        "is_indoor",
        "fold",
        (1 / (1 + exp(-log_odds))).alias("indoor_score"),
    )


def _build_features(star: StarSchema, min_hours: int) -> DataFrame:
    """Build features comparing each sensor to regional weather: indoor air is warmer, drier, more stable and less
    correlated with it. Weather is the mean of all sensors in a region, regardless of flag, to avoid label leakage.
    """
    facts_df = star.temperature.filter(col("temperature").isNotNull()).join(
        regions(star, _REGION_DEGREES), "location_id"
    )
    join_keys = [*REGION, "time_id"]
    weather_df = facts_df.groupBy(*join_keys).agg(
        avg("temperature").alias("air"), avg("humidity").alias("dampness")
    )
    sensor_stddev = stddev_pop("temperature") + 0.1
    weather_stddev = stddev_pop("air") + 0.1
    return (
        join_skewed_aggregate(facts_df, weather_df, join_keys)
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("hours"),
            avg("temperature").alias("warmth"),
            avg(col("temperature") - col("air")).alias("excess_warmth"),
            coalesce(avg(col("humidity") - col("dampness")), lit(0.0)).alias(
                "excess_dampness"
            ),
            log(weather_stddev / sensor_stddev).alias("calmness"),
            (covar_pop("temperature", "air") / (weather_stddev * weather_stddev)).alias(
                "coupling"
            ),
        )
        .filter(col("hours") >= min_hours)
    )
