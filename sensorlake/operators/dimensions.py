"""Builders for the sensor, location and time dimensions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, month, weekday, when, year

from sensorlake.functions.clock import hour_start, is_weekend
from sensorlake.model import DIMENSIONS, LOCATION, TableSpec
from sensorlake.operators import geocoding
from sensorlake.operators.frames import first_per_key, union_by_name, filter_new_keys

# File name substring that identifies an indoor sensor.
INDOOR_MARKER = "indoor"


def build_time_rows(df: DataFrame) -> DataFrame:
    """Build one time dimension row per distinct `time_id`. Weeks start on Monday (day 0)."""
    ts = hour_start(col("time_id"))
    return (
        df.select("time_id")
        .distinct()
        .select(
            "time_id",
            ts.alias("ts"),
            year(ts).cast("smallint").alias("cal_year"),
            month(ts).cast("smallint").alias("cal_month"),
            weekday(ts).cast("smallint").alias("day_of_week"),
            is_weekend(weekday(ts)).alias("isweekend"),
        )
    )


def build_sensor_rows(first_records: DataFrame) -> DataFrame:
    """Build one sensor dimension row per sensor, using the record whose file name sorts first."""
    deduplicated = first_per_key(
        first_records.select("sensor_id", "sensor_type", "file_name"),
        ["sensor_id"],
        ["file_name"],
    )
    return deduplicated.select(
        "sensor_id",
        "sensor_type",
        col("file_name").contains(INDOOR_MARKER).alias("is_indoor"),
    )


def geocode_new_locations(
    first_records: DataFrame, existing_locations: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Return one geocoded row per location not in `existing_locations`, with `has_address` and the source `file_name`.

    Deduplication prefers candidates with an address, then the lowest file name. Existing locations are dropped before
    the spatial join, so its cost scales with the number of new locations rather than the size of the network.
    """
    candidates = first_records.groupBy("location_id", "lat", "lon").agg(
        F.min("file_name").alias("file_name")
    )
    points = filter_new_keys(candidates, existing_locations, ["location_id"])
    geocoded = geocoding.with_place(points, boundaries).withColumn(
        "has_address", geocoding.has_address()
    )
    deduplicated = first_per_key(
        geocoded, ["location_id"], [desc("has_address"), "file_name"]
    ).select("*", "place.*")
    return deduplicated.withColumnsRenamed(
        {"lat": "latitude", "lon": "longitude"}
    ).select(*LOCATION.columns, "has_address", "file_name")


def refresh_addresses(locations: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Update each location's address and time zone where a boundary matches, and add a `changed` flag."""
    points = locations.withColumns({"lat": col("latitude"), "lon": col("longitude")})
    updates = {
        name: when(geocoding.has_address(), col("place")[name]).otherwise(col(name))
        for name in geocoding.ADDRESS_COLUMNS
    }
    updates["timezone"] = coalesce("place.timezone", "timezone")
    is_unchanged = reduce(
        and_, (value.eqNullSafe(col(name)) for name, value in updates.items())
    )
    geocoded = geocoding.with_place(points, boundaries)
    return geocoded.withColumns({**updates, "changed": ~is_unchanged}).select(
        *locations.columns, "changed"
    )


def union_dimensions(
    tables: Mapping[TableSpec, DataFrame], extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Union the three dimensions into a common schema: `dimension`, `id`, all attributes and `extra_cols`."""
    labelled = (
        df.select(
            lit(spec.label).alias("dimension"),
            col(spec.key[0]).alias("id"),
            *spec.attributes,
            *extra_cols,
        )
        for spec, df in tables.items()
    )
    return union_by_name(labelled).select(
        "dimension",
        "id",
        *(name for spec in DIMENSIONS for name in spec.attributes),
        *extra_cols,
    )
