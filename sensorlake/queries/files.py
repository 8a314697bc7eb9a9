"""Jobs that validate, read and transform staged sensor files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sensorlake.functions.text import file_name
from sensorlake.model import FACT_KEY, FACTS, LOCATION, MEASURE_NAMES, SENSOR
from sensorlake.operators import sensor_files
from sensorlake.operators.frames import union_by_name
from sensorlake.plans import transformation
from sensorlake.runtime import pin, new_scratch_path, repartition_small_scan
from sensorlake.sources.snapshot import Snapshot
from sensorlake.sources.table import Table


def validate_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and first record of every staged file. Rejected files are quarantined."""
    files = Snapshot(spark, data_dir).staged_files
    named_files = files.select(
        "object_key", file_name(col("object_key")).alias("file_name"), "csv_text"
    )
    validation_results = pin(sensor_files.validate_files(named_files).drop("data_rows"))
    schema = {"object_key": "string", "status": "string", "missing_columns": "string"}
    quarantine = Table(spark, new_scratch_path(spark, "refused-files"), schema)
    quarantine.append(validation_results.filter(col("status") != sensor_files.ACCEPTED))
    return validation_results


def read_sensor_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all staged files, pending or processed, into typed rows using each file's own header."""
    staging = Snapshot(spark, data_dir).restore(waiting=True, retired=True).staging
    return sensor_files.read_rows(staging.listing())


def header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distinct headers of staged files to detect schema drift and columns that the load ignores."""
    return sensor_files.summarize_header_layouts(
        repartition_small_scan(Snapshot(spark, data_dir).staged_files, "object_key")
    )


def transform_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and aggregate pending files into fact files, then read the hourly means back."""
    lake = Snapshot(spark, data_dir).restore(waiting=True)
    deliveries = transformation.transform_measurements(lake)
    facts = union_by_name(lake.zone.read_rows(deliveries, spec) for spec in FACTS)
    return facts.groupBy("file_name", *FACT_KEY).agg(
        *(F.max(name).alias(name) for name in MEASURE_NAMES)
    )


def transform_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode new locations from pending files, write them as CSV, and read the rows back."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.restore([LOCATION], waiting=True, bundle=True)
    return lake.zone.read_rows(
        transformation.transform_locations(lake, snapshot.boundaries), LOCATION
    )


def transform_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write new sensors from pending files as CSV and read the rows back."""
    lake = Snapshot(spark, data_dir).restore([SENSOR], waiting=True, bundle=True)
    return lake.zone.read_rows(transformation.transform_sensors(lake), SENSOR)


def transform_and_retire_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full transformation stage and return the outcome of each pending file."""
    snapshot = Snapshot(spark, data_dir)
    return transformation.transform(
        snapshot.restore([SENSOR, LOCATION], waiting=True), snapshot.boundaries
    )
