"""Queries that fit and apply models to warehouse data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorlake.models import (
    anomalies,
    forecast,
    humidity,
    indoor,
    kriging,
    profiles,
    unmonitored,
)
from sensorlake.sources.snapshot import open_star_schema


def forecast_next_hour(
    spark: SparkSession, data_dir: str, test_from: str = "2023-04-05"
) -> DataFrame:
    """Forecast each outdoor sensor's particle level one hour ahead for the days after the training period."""
    return forecast.forecast_next_hour(
        open_star_schema(spark, data_dir), datetime.fromisoformat(test_from)
    )


def humidity_effect_model(
    spark: SparkSession, data_dir: str, min_rows: int = 100
) -> DataFrame:
    """Estimate the effect of humidity and temperature on particle readings per sensor type."""
    return humidity.fit_humidity_effect(
        humidity.observations(open_star_schema(spark, data_dir)), min_rows
    )


def humidity_corrected_particles(
    spark: SparkSession, data_dir: str, dry_humidity: float = 50.0, min_rows: int = 100
) -> DataFrame:
    """Return every outdoor p_1 alongside its value corrected to at most `dry_humidity` percent humidity."""
    return humidity.correct_for_humidity(
        open_star_schema(spark, data_dir), dry_humidity, min_rows
    )


def daily_profile_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster locations by the shape of their daily profile, e.g. into traffic, heating or background sites."""
    return profiles.cluster_profiles(
        profiles.build_daily_profiles(open_star_schema(spark, data_dir)), num_clusters
    )


def classify_indoor_sensors(
    spark: SparkSession, data_dir: str, min_hours: int = 24
) -> DataFrame:
    """Score how likely each climate sensor is to be indoors, using only its time series."""
    return indoor.indoor_scores(open_star_schema(spark, data_dir), min_hours)


def estimate_unmonitored_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's daily particle level with its own measurements held out."""
    return unmonitored.estimate_held_out(open_star_schema(spark, data_dir))


def faulty_sensor_scores(
    spark: SparkSession, data_dir: str, threshold: float = 5.0
) -> DataFrame:
    """Score each sensor and day for bias, drift, noise and stuck values."""
    return anomalies.fault_scores(open_star_schema(spark, data_dir), threshold)


def surface_with_uncertainty(
    spark: SparkSession, data_dir: str, radius_km: float = 60.0
) -> DataFrame:
    """Map hourly particle levels by kriging, with uncertainty intervals and the most useful sites for a new sensor."""
    return kriging.surface_with_uncertainty(
        open_star_schema(spark, data_dir), radius_km
    )
