"""Queries that clean, aggregate, geocode and profile raw readings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sensorlake.analytics import faults, network, quality, series, sketches
from sensorlake.functions.clock import hour_key
from sensorlake.model import MEASURE_NAMES, RAW_READING_SCHEMA
from sensorlake.operators import cleaning, dimensions, facts, geocoding
from sensorlake.runtime import new_scratch_path
from sensorlake.sources.snapshot import Snapshot
from sensorlake.sources.table import Table


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete and plausible readings, with measures cast to numbers."""
    return _read_clean_readings(spark, data_dir).select(
        "file_name", "line_no", *cleaning.READING_KEYS, *MEASURE_NAMES
    )


def quarantine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the full row of each invalid reading and return its rejection reason and offending field."""
    quarantine = Table(
        spark,
        new_scratch_path(spark, "faulty-readings"),
        {**RAW_READING_SCHEMA, **cleaning.ERROR_COLUMNS},
    )
    quarantine.append(cleaning.faulty_readings(Snapshot(spark, data_dir).readings))
    return quarantine.read().select("file_name", "line_no", *cleaning.ERROR_COLUMNS)


def hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means per file, sensor, location and hour, and route them to the fact tables."""
    return facts.route_to_fact_tables(
        facts.hourly_means(_read_clean_readings(spark, data_dir))
    )


def build_time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a time dimension row for every hour with at least one valid reading."""
    return dimensions.build_time_rows(
        _read_clean_readings(spark, data_dir).withColumn("time_id", hour_key(col("ts")))
    )


def reverse_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address of every measurement point that can be reverse geocoded."""
    snapshot = Snapshot(spark, data_dir)
    return geocoding.reverse_geocode(
        geocoding.count_readings_by_point(snapshot.readings), snapshot.boundaries
    )


def lookup_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time zone and reading count of every measurement point."""
    snapshot = Snapshot(spark, data_dir)
    points = geocoding.with_timezone(
        geocoding.count_readings_by_point(snapshot.readings), snapshot.boundaries
    )
    return points.select("lat", "lon", "timezone", "reading_count")


def reading_quality_report(
    spark: SparkSession, data_dir: str, late_after_hours: int = 72
) -> DataFrame:
    """Count valid, dropped, duplicate and late readings per arrival day and sensor type."""
    return quality.reading_quality(
        Snapshot(spark, data_dir).readings, timedelta(hours=late_after_hours)
    )


def sensor_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's locations and the periods it spent at them."""
    return network.sensor_location_history(Snapshot(spark, data_dir).readings)


def latest_humidity_for_particles(
    spark: SparkSession, data_dir: str, tolerance_minutes: int = 30
) -> DataFrame:
    """As-of join each particle reading to the latest humidity measured at its location."""
    return series.with_latest_humidity(
        Snapshot(spark, data_dir).readings, timedelta(minutes=tolerance_minutes)
    )


def stuck_sensor_runs(
    spark: SparkSession, data_dir: str, min_readings: int = 12, min_minutes: int = 60
) -> DataFrame:
    """Find long runs in which a sensor reports the same value."""
    return faults.stuck_runs(
        Snapshot(spark, data_dir).readings, min_readings, timedelta(minutes=min_minutes)
    )


def reading_spikes(
    spark: SparkSession,
    data_dir: str,
    window_radius: int = 5,
    min_jump: float = 10.0,
    spread_factor: float = 6.0,
) -> DataFrame:
    """Find particle readings that pass the plausibility checks but deviate sharply from their neighbours in time."""
    return faults.spikes(
        Snapshot(spark, data_dir).readings, window_radius, min_jump, spread_factor
    )


def approx_measure_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate quantiles of each raw measure per sensor type, for evaluating the plausibility limits."""
    return sketches.measure_quantiles(Snapshot(spark, data_dir).readings, percents)


def approx_busiest_locations(
    spark: SparkSession, data_dir: str, min_share: float = 0.003
) -> DataFrame:
    """Find the locations that produce a disproportionate share of all readings (heavy hitters)."""
    return sketches.busiest_locations(Snapshot(spark, data_dir).readings, min_share)


def _read_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_readings(Snapshot(spark, data_dir).readings)
