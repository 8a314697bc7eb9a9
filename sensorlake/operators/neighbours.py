"""Exact k-nearest-neighbour search on the globe that avoids quadratic cost in dense regions.

A fixed grid would compare all pairs of points in a city. Instead, a search radius is computed for each point: the
smallest enclosing cube with enough other points bounds the distance to its k-th neighbour. The search then uses a grid
whose cube size matches that radius, from a few metres in dense regions to many kilometres in sparse ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from sensorlake.functions.sphere import AXES, arc_m, norm, position
from sensorlake.operators.frames import join_skewed_aggregate, top_per_key
from sensorlake.runtime import pin

# A cube's side is 2 ** level metres. At the finest level all points in a cube are less than half a metre apart.
_FINEST_LEVEL = -2
_NO_LIMIT = 2**63 - 1


def find_nearest_neighbours(
    points: DataFrame, k: int, max_distance_m: int
) -> DataFrame:
    """Find the `k` nearest neighbours of each point (id, latitude, longitude) within `max_distance_m`.

    Returns (id, neighbour_rank, neighbour_id, distance_m). Distances are rounded to whole metres, and ties are broken
    by lowest id.
    """
    positions = points.withColumns(position(col("latitude"), col("longitude"))).select(
        "id", *AXES
    )
    top_level = math.ceil(math.log2(2 * max_distance_m + 2))
    probes = _explode_search_cubes(
        pin(_with_search_radius(positions, k, max_distance_m, top_level))
    )

    # Among points with identical coordinates, only the k + 1 lowest ids can be nearest neighbours.
    targets = _explode_cube_levels(
        top_per_key(positions, AXES, ["id"], k + 1, "copy_no"), 1, top_level
    )
    targets = targets.select(
        "cube", col("id").alias("neighbour_id"), struct(*AXES).alias("there")
    )
    # Spark's size estimates ignore `explode`, so force sort-merge joins to avoid broadcasting underestimated inputs.
    probe_keys = probes.select("cube", "id_limit").distinct()
    candidates = (
        probe_keys.join(targets.hint("merge"), "cube")
        .filter("neighbour_id <= id_limit")
        .hint("merge")
    )

    chord = norm(col(axis) - col("there")[axis] for axis in AXES)
    pairs = (
        probes.join(candidates, ["cube", "id_limit"])
        .filter((col("id") != col("neighbour_id")) & (chord < col("reach") + 1))
        .withColumn("distance_m", _chord_to_rounded_metres(chord))
        .filter("distance_m <= reach")
        .select("id", "neighbour_id", "distance_m")
    )
    nearest = top_per_key(
        pairs, ["id"], ["distance_m", "neighbour_id"], k, "neighbour_rank"
    )
    return nearest.select("id", "neighbour_rank", "neighbour_id", "distance_m")


def _with_search_radius(
    positions: DataFrame, k: int, max_distance_m: int, top_level: int
) -> DataFrame:
    """Add `reach`, each point's search radius in metres, and `id_limit`, an upper bound on its neighbours' ids.

    When the radius is 0, neighbours are ranked by id alone, so the maximum of any k + 1 ids in the point's cube is an
    upper bound. Taking the lowest id from each of k + 1 hash buckets yields such a set with a plain aggregation.
    """
    cube_points = _explode_cube_levels(positions, _FINEST_LEVEL, top_level - 2)
    id_bucket = pmod(xxhash64("id"), lit(k + 1))
    bucket_min_ids = (
        coalesce(F.min(when(id_bucket == n, col("id"))), F.max("id"))
        for n in range(k + 1)
    )
    dense_cubes = (
        cube_points.groupBy("cube")
        .agg(
            count("*").alias("size"),
            greatest(*bucket_min_ids).alias("id_limit"),
            *(
                agg_fn(axis).alias(f"{agg_fn.__name__}_{axis}")
                for axis in AXES
                for agg_fn in (F.min, F.max)
            ),
        )
        .filter(col("size") > k)
    )
    far_corner_chord = norm(
        greatest(col(a) - col(f"min_{a}"), col(f"max_{a}") - col(a)) for a in AXES
    )
    radius_bound = when(
        col("size").isNotNull(), _chord_to_rounded_metres(far_corner_chord)
    )
    point_bounds = join_skewed_aggregate(
        cube_points, dense_cubes, ["cube"], "left"
    ).withColumn("bound", radius_bound)
    return point_bounds.groupBy("id", *AXES).agg(
        least(F.min("bound"), lit(max_distance_m)).alias("reach"),
        F.min(when(col("bound") == 0, col("id_limit")).otherwise(_NO_LIMIT)).alias(
            "id_limit"
        ),
    )


def _explode_search_cubes(query_points: DataFrame) -> DataFrame:
    """Emit one row per point and cube to search: at most eight cubes, with a side at least twice the search radius."""
    radius = col("reach") + 0.51
    probes = query_points.withColumn("level", ceil(log2(2 * radius)).cast("int"))
    for axis in AXES:
        index_range = sequence(_index(col(axis) - radius), _index(col(axis) + radius))
        probes = probes.withColumn(f"cube_{axis}", explode(index_range))
    return probes.select(
        *query_points.columns,
        xxhash64("level", *(f"cube_{axis}" for axis in AXES)).alias("cube"),
    )


def _explode_cube_levels(
    positions: DataFrame, finest_level: int, coarsest_level: int
) -> DataFrame:
    """Emit one row per point and grid level, with the `cube` containing the point at that level."""
    levels = positions.withColumn(
        "level", explode(sequence(lit(finest_level), lit(coarsest_level)))
    )
    return levels.withColumn(
        "cube", xxhash64("level", *(_index(col(axis)) for axis in AXES))
    )


def _index(coordinate: Column) -> Column:
    return floor(coordinate / F.pow(2.0, "level"))


def _chord_to_rounded_metres(chord: Column) -> Column:
    return floor(arc_m(chord) + 0.5)
