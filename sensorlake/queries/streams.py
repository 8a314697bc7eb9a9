"""Streaming views, backfilled by replaying stored readings in chunks and restarting the stream after each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.runtime import new_scratch_path
from sensorlake.sources.snapshot import Snapshot
from sensorlake.streaming import episodes, feed, readings, windows
from sensorlake.streaming.base import ReadingJob

DELIVERIES = 3


def stream_hourly_means(
    spark: SparkSession, data_dir: str, num_chunks: int = DELIVERIES
) -> DataFrame:
    """Maintain hourly means per sensor and location, regardless of how late readings arrive."""
    return _backfill(spark, data_dir, num_chunks, readings.HourlyMeans)


def stream_distinct_readings(
    spark: SparkSession, data_dir: str, num_chunks: int = DELIVERIES
) -> DataFrame:
    """Deduplicate readings by sensor and timestamp, emitting each exactly once."""
    return _backfill(spark, data_dir, num_chunks, readings.DistinctReadings)


def stream_current_values(
    spark: SparkSession, data_dir: str, num_chunks: int = DELIVERIES
) -> DataFrame:
    """Maintain the latest valid value per sensor and measure for a live map."""
    return _backfill(spark, data_dir, num_chunks, readings.CurrentValues)


def stream_city_sliding_means(
    spark: SparkSession, data_dir: str, num_chunks: int = DELIVERIES
) -> DataFrame:
    """Compute each city's mean outdoor particle level over three-hour sliding windows."""
    return _backfill(
        spark,
        data_dir,
        num_chunks,
        windows.CitySlidingMeans,
        Snapshot(spark, data_dir).star,
    )


def stream_particle_climate_pairs(
    spark: SparkSession, data_dir: str, num_chunks: int = DELIVERIES
) -> DataFrame:
    """Join particle and climate readings taken at the same location within five minutes of each other."""
    return _backfill(spark, data_dir, num_chunks, windows.ParticleClimatePairs)


def stream_sensor_sessions(
    spark: SparkSession, data_dir: str, num_chunks: int = DELIVERIES
) -> DataFrame:
    """Sessionize readings into the periods when each sensor was online."""
    return _backfill(spark, data_dir, num_chunks, episodes.SensorSessions)


def stream_particle_alerts(
    spark: SparkSession, data_dir: str, num_chunks: int = DELIVERIES
) -> DataFrame:
    """Emit alerts that open when a sensor's particle level stays high and close once it has clearly fallen."""
    return _backfill(spark, data_dir, num_chunks, episodes.ParticleAlerts)


def _backfill(
    spark: SparkSession,
    data_dir: str,
    num_chunks: int,
    job_class: type[ReadingJob],
    *job_args,
) -> DataFrame:
    job = job_class(spark, new_scratch_path(spark, "stream"), *job_args)
    return feed.replay_readings(Snapshot(spark, data_dir).readings, job, num_chunks)
