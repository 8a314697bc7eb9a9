"""A scalable point-in-polygon join implemented with equi-joins.

Points are joined to areas on a multi-resolution grid. The cell size scales with the area, which bounds the number of
cells per area. Points inside an area's bounding box are then joined only to the edges in their latitude band and
tested by ray casting to the east.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    bit_xor,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from sensorlake.operators.frames import with_columns_evaluated_once

# Cell sizes in degrees. Each area uses the smallest size at which its extent is at most _CELLS_ACROSS cells.
_CELL_DEGREES = (1 / 16, 1.0, 16.0, 256.0)
_CELLS_ACROSS = 8
_EDGES_PER_BAND = 8
# Coordinates are clamped to this limit so that extreme values cannot overflow the cell index.
_GRID_LIMIT = 512.0


def find_containing_areas(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Return each point (lat, lon) once per containing area, with its `area_id`. Point rows must be distinct.

    Uses the even-odd rule: an area (area_id, rings) contains a point if an odd number of its edges have exactly one
    endpoint strictly north of the point and pass strictly east of it. As a result, holes are excluded, ring orientation
    does not matter, and a point on a border belongs to one side only.
    """
    bounded_areas = _with_bounding_boxes(areas)
    lat, lon = col("lat"), col("lon")
    points_by_cell_size = points.withColumn(
        "cell_size", explode(lit(list(_CELL_DEGREES)))
    )
    candidates = (
        points_by_cell_size.withColumns(
            {"cell_x": _cell_index(lon), "cell_y": _cell_index(lat)}
        )
        .join(_explode_covered_cells(bounded_areas), ["cell_size", "cell_x", "cell_y"])
        .filter(
            (lat >= col("south"))
            & (lat < col("north"))
            & lon.between(col("west"), col("east"))
        )
        .select(*points.columns, "area_id", _band_index(lat).alias("band"))
    )
    low, high = col("low"), col("high")
    spans_latitude = (low["lat"] <= lat) & (lat < high["lat"])
    passes_east = (low["lon"] - lon) * (high["lat"] - lat) > (high["lon"] - lon) * (
        low["lat"] - lat
    )
    return (
        candidates.join(_explode_edges_by_band(bounded_areas), ["area_id", "band"])
        .filter(spans_latitude & passes_east)
        .groupBy(*points.columns, "area_id")
        .agg(bit_xor(lit(1)).alias("odd"))
        .filter("odd = 1")
        .drop("odd")
    )


def _with_bounding_boxes(areas: DataFrame) -> DataFrame:
    vertices = flatten("rings")
    bounded_areas = with_columns_evaluated_once(
        areas.select("area_id", "rings"),
        {
            "west": array_min(vertices["lon"]),
            "east": array_max(vertices["lon"]),
            "south": array_min(vertices["lat"]),
            "north": array_max(vertices["lat"]),
            "bands": ceil(F.size(vertices) / _EDGES_PER_BAND),
        },
    )
    return bounded_areas.filter(col("north") > col("south"))


def _explode_covered_cells(bounded_areas: DataFrame) -> DataFrame:
    extent = greatest(col("east") - col("west"), col("north") - col("south"))
    candidate_sizes = (
        when(extent <= size * _CELLS_ACROSS, size) for size in _CELL_DEGREES[:-1]
    )
    return (
        bounded_areas.drop("rings")
        .withColumn("cell_size", coalesce(*candidate_sizes, lit(_CELL_DEGREES[-1])))
        .withColumn(
            "cell_x",
            explode(sequence(_cell_index(col("west")), _cell_index(col("east")))),
        )
        .withColumn(
            "cell_y",
            explode(sequence(_cell_index(col("south")), _cell_index(col("north")))),
        )
    )


def _explode_edges_by_band(bounded_areas: DataFrame) -> DataFrame:
    """Return each non-horizontal edge, oriented south to north, once per latitude band it overlaps."""
    area_columns = ("area_id", "south", "north", "bands")
    rings = bounded_areas.select(*area_columns, explode("rings").alias("start")).filter(
        F.size("start") > 1
    )
    next_vertices = concat(F.slice("start", 2, F.size("start")), F.slice("start", 1, 1))
    segments = rings.select(
        *area_columns, inline(arrays_zip("start", next_vertices)).alias("start", "end")
    )
    start, end = col("start"), col("end")
    is_upward = start["lat"] < end["lat"]
    endpoints = {
        "low": when(is_upward, start).otherwise(end),
        "high": when(is_upward, end).otherwise(start),
    }
    edges = segments.filter(start["lat"] != end["lat"]).withColumns(endpoints)
    overlapping_bands = sequence(
        _band_index(col("low.lat")), _band_index(col("high.lat"))
    )
    return edges.select("area_id", *endpoints, explode(overlapping_bands).alias("band"))


def _cell_index(degrees: Column) -> Column:
    return floor(
        least(greatest(degrees, lit(-_GRID_LIMIT)), lit(_GRID_LIMIT)) / col("cell_size")
    )


def _band_index(lat: Column) -> Column:
    return floor(
        try_divide(lat - col("south"), col("north") - col("south")) * col("bands")
    )
