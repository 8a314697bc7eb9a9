"""Readers for the boundary polygons used in reverse geocoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    flatten,
    format_string,
    from_json,
    struct,
    transform,
    when,
)

from sensorlake.model import to_ddl

_ADDRESS_SCHEMA = dict.fromkeys(
    ("city", "state", "country", "country_code", "postcode"), "string"
)
_PROPERTIES_SCHEMA = {
    "area_id": "bigint",
    "layer": "string",
    "priority": "int",
    "timezone": "string",
}
BOUNDARY_SCHEMA = {
    **_PROPERTIES_SCHEMA,
    "rings": "array<array<struct<lon: double, lat: double>>>",
    "address": f"struct<{to_ddl(_ADDRESS_SCHEMA)}>",
}


def read_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """Read boundaries from a Parquet table with `BOUNDARY_SCHEMA`, or from a `.geojsonl` file or directory."""
    if path.rstrip("/").endswith(".geojsonl"):
        return _read_features(spark, path)
    return spark.read.schema(to_ddl(BOUNDARY_SCHEMA)).parquet(path)


def _read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read line-delimited GeoJSON Polygon and MultiPolygon features, with columns and address fields as properties."""
    schema = f"properties struct<{to_ddl(_PROPERTIES_SCHEMA | _ADDRESS_SCHEMA)}>, geometry struct<type: string, coordinates: string>"
    features_df = (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .json(path)
        .select("properties.*", "geometry.*")
    )
    coordinates = col("coordinates")
    polygons = when(
        col("type") == "Polygon", format_string("[%s]", coordinates)
    ).otherwise(coordinates)
    rings = transform(
        flatten(from_json(polygons, "array<array<array<array<double>>>>")),
        lambda ring: transform(
            ring, lambda vertex: struct(vertex[0].alias("lon"), vertex[1].alias("lat"))
        ),
    )
    areas_df = features_df.filter(col("type").isin("Polygon", "MultiPolygon"))
    return areas_df.select(
        *_PROPERTIES_SCHEMA,
        rings.alias("rings"),
        struct(*_ADDRESS_SCHEMA).alias("address"),
    )
