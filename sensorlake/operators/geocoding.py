"""Reverse geocoding and time zone lookup using a boundaries table instead of a web service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from sensorlake.functions.parsing import is_finite
from sensorlake.operators.frames import union_by_name
from sensorlake.operators.polygons import find_containing_areas

# Each layer is named after the column that its areas populate in the boundaries table.
ADDRESS_LAYER = "address"
TIMEZONE_LAYER = "timezone"
ADDRESS_COLUMNS = ("city", "state", "country", "country_code", "zipcode")


def count_readings_by_point(readings: DataFrame) -> DataFrame:
    """Return the `reading_count` for each distinct finite (lat, lon)."""
    valid_readings = readings.filter(is_finite(col("lat")) & is_finite(col("lon")))
    return valid_readings.groupBy("lat", "lon").agg(count("*").alias("reading_count"))


def with_place(points: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Add a `place` struct (area_id, address fields, timezone) to distinct rows with (lat, lon) coordinates.

    In each layer, the matching area with the lowest priority value is selected, with ties broken by lowest id. If no
    address area matches, area_id is null. A missing city, state or country defaults to '', and city does not fall back
    to town or village.
    """
    areas = boundaries.select(
        "area_id",
        struct("layer", "priority", ADDRESS_LAYER, TIMEZONE_LAYER).alias("area"),
    )
    containing_areas = find_containing_areas(points, boundaries).join(areas, "area_id")

    def select_best_area(layer: str) -> Column:
        return F.min(
            when(
                col("area.layer") == layer,
                struct("area.priority", "area_id", f"area.{layer}"),
            )
        )

    address = select_best_area(ADDRESS_LAYER)["address"]
    place = struct(
        select_best_area(ADDRESS_LAYER)["area_id"].alias("area_id"),
        *(
            coalesce(address[name], lit("")).alias(name)
            for name in ("city", "state", "country")
        ),
        address["country_code"].alias("country_code"),
        address["postcode"].alias("zipcode"),
        select_best_area(TIMEZONE_LAYER)["timezone"].alias("timezone"),
    )
    return (
        union_by_name([containing_areas, points])
        .groupBy(*points.columns)
        .agg(place.alias("place"))
    )


def has_address() -> Column:
    """Check whether a row returned by `with_place` falls within an address area."""
    return col("place.area_id").isNotNull()


def reverse_geocode(points: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return the area_id and address of distinct points (lat, lon), dropping points with no match."""
    geocoded = with_place(
        points.select("lat", "lon"), boundaries.filter(col("layer") == ADDRESS_LAYER)
    )
    return (
        geocoded.filter(has_address()).select("lat", "lon", "place.*").drop("timezone")
    )


def with_timezone(points: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Add `timezone` to distinct rows with (lat, lon) coordinates; it is null if no zone matches."""
    geocoded = with_place(points, boundaries.filter(col("layer") == TIMEZONE_LAYER))
    return geocoded.select(*points.columns, "place.timezone")
