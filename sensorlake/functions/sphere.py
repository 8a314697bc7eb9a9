"""Spherical geometry and great-circle distances.

Neighbour searches use 3D Cartesian coordinates, which need no special handling at the poles or the antimeridian.
The Euclidean (chord) distance between two points increases monotonically with their great-circle distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the haversine distance in metres between two points given in degrees."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlon = sin(radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0))))


def position(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred Cartesian coordinates in metres."""
    xy_radius = EARTH_RADIUS_M * cos(radians(lat))
    return {
        "x": xy_radius * cos(radians(lon)),
        "y": xy_radius * sin(radians(lon)),
        "z": EARTH_RADIUS_M * sin(radians(lat)),
    }


def norm(components: Iterable[Column]) -> Column:
    """Compute the Euclidean norm of a vector."""
    return sqrt(
        reduce(
            lambda acc, square: acc + square,
            (component * component for component in components),
        )
    )


def arc_m(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance, in metres."""
    return 2 * EARTH_RADIUS_M * asin(least(chord / (2 * EARTH_RADIUS_M), lit(1.0)))


def chord_m(arc: float) -> float:
    """Convert a great-circle distance to a chord length, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc / (2 * EARTH_RADIUS_M), math.pi / 2))
