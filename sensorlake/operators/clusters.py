"""Exact density clustering (DBSCAN) on the globe that avoids all-pairs comparisons in dense regions.

Space is divided into cubes small enough that any two points in one cube are neighbours (after Gan and Tao, "DBSCAN
Revisited", 2015). All points in a dense cube are therefore core points of the same cluster. It remains to count the
neighbours of points in sparse cubes and to determine which adjacent cubes are connected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    shiftright,
    struct,
    when,
)

from sensorlake.functions.sphere import AXES, chord_m, norm, position
from sensorlake.operators.components import with_component
from sensorlake.operators.frames import union_by_name
from sensorlake.runtime import pin

# Positions are in units of the cube side length, so the neighbourhood radius equals the cube diagonal.
_DISTANCE_THRESHOLD = math.sqrt(3) * (1 + 1e-9)
# Two boxes are compared point by point once either contains at most this many points.
_SMALL_BOX_LIMIT = 32


def find_density_clusters(
    points: DataFrame, radius_m: int, min_neighbours: int
) -> DataFrame:
    """Cluster points (id, latitude, longitude) and return id, `kind` and `cluster_id` (the cluster's lowest core id).

    Points are neighbours if their distance, rounded to whole metres, is at most `radius_m`. A point with at least
    `min_neighbours` neighbours, excluding itself, is 'core'. Any other point with a core neighbour is 'border' and is
    assigned the lowest cluster id among its core neighbours. The rest are 'isolated'.
    """
    cube_side_m = chord_m(radius_m + 0.5) / _DISTANCE_THRESHOLD
    position_m = position(col("latitude"), col("longitude"))
    grid_position = struct(
        *((position_m[axis] / cube_side_m).alias(axis) for axis in AXES)
    )
    grid_points = points.select("id", grid_position.alias("at")).withColumn(
        "cube", _cube_at_depth(0)
    )
    boxes = _build_bounding_boxes(grid_points, 0)
    adjacent_boxes = pin(_find_adjacent_boxes(boxes))
    neighbour_counts = pin(
        _count_sparse_neighbours(grid_points, adjacent_boxes, min_neighbours)
    )

    neighbour_totals = neighbour_counts.groupBy("id").agg(
        F.sum("points").alias("points")
    )
    non_core_ids = neighbour_totals.filter(col("points") <= min_neighbours).select("id")
    core_points = pin(grid_points.join(non_core_ids, "id", "left_anti"))
    leaders = core_points.groupBy("cube").agg(F.min("id").alias("leader"))
    clusters = with_component(
        leaders,
        "leader",
        _find_connected_cubes(core_points, adjacent_boxes),
        "cluster_id",
    ).drop("leader")

    core_neighbours = neighbour_counts.join(
        non_core_ids.withColumnRenamed("id", "other_id"), "other_id", "left_anti"
    )
    border_clusters = (
        core_neighbours.join(clusters, "cube")
        .groupBy("id")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    non_core_kind = when(col("cluster_id").isNull(), "isolated").otherwise("border")
    return union_by_name(
        [
            core_points.join(clusters, "cube").select(
                "id", lit("core").alias("kind"), "cluster_id"
            ),
            non_core_ids.join(border_clusters, "id", "left").select(
                "id", non_core_kind.alias("kind"), "cluster_id"
            ),
        ]
    )


def _cube_at_depth(depth: int) -> Column:
    """Return the cube containing a point after the side length has been halved `depth` times."""
    return struct(*(floor(col("at")[axis] * 2.0**depth).alias(axis) for axis in AXES))


def _parent_cube(cube: Column, halvings: int) -> Column:
    return struct(*(shiftright(cube[axis], halvings).alias(axis) for axis in AXES))


def _build_bounding_boxes(grid_points: DataFrame, depth: int) -> DataFrame:
    """Build a `box` struct per cube: its index, point count, bounds, lowest id (leader) and that point's position."""
    grid_position = col("at")
    box = struct(
        "cube",
        count("*").alias("size"),
        struct(*(F.min(grid_position[axis]).alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(grid_position[axis]).alias(axis) for axis in AXES)).alias(
            "high"
        ),
        F.min("id").alias("leader"),
        struct(*(min_by(grid_position[axis], "id").alias(axis) for axis in AXES)).alias(
            "sample"
        ),
    )
    return (
        grid_points.withColumn("cube", _cube_at_depth(depth))
        .groupBy("cube")
        .agg(box.alias("box"))
        .select("box")
    )


def _within_radius(point_a: Column, point_b: Column) -> Column:
    return norm(point_a[axis] - point_b[axis] for axis in AXES) < _DISTANCE_THRESHOLD


def _boxes_within_radius() -> Column:
    a, b = col("a"), col("b")
    gaps = (
        greatest(
            a["low"][axis] - b["high"][axis], b["low"][axis] - a["high"][axis], lit(0.0)
        )
        for axis in AXES
    )
    return norm(gaps) < _DISTANCE_THRESHOLD


def _find_adjacent_boxes(boxes: DataFrame) -> DataFrame:
    """Return the box pairs (a, b), including self-pairs, that may contain neighbouring points.

    Such boxes are at most two cubes apart, so the join key is a block of 4 x 4 x 4 cubes. Each box probes eight blocks.
    """
    probes = boxes.select(col("box").alias("a"))
    for axis in AXES:
        index = col("a.cube")[axis]
        probes = probes.withColumn(
            axis, explode(array(shiftright(index - 2, 2), shiftright(index + 2, 2)))
        )
    targets = boxes.select(
        col("box").alias("b"), _parent_cube(col("box.cube"), 2).alias("block")
    )
    return (
        probes.select("a", struct(*AXES).alias("block"))
        .join(targets, "block")
        .filter(_boxes_within_radius())
        .select("a", "b")
    )


def _find_close_point_pairs(
    box_pairs: DataFrame, grid_points: DataFrame, depth: int
) -> DataFrame:
    """Expand box pairs into one row per pair of neighbouring points, with `id` from a and `other_id` from b."""
    points_a = grid_points.select(_cube_at_depth(depth).alias("cube_a"), "id", "at")
    points_b = grid_points.select(
        _cube_at_depth(depth).alias("cube_b"),
        col("id").alias("other_id"),
        col("at").alias("other_at"),
    )
    keyed_pairs = box_pairs.withColumns(
        {"cube_a": col("a.cube"), "cube_b": col("b.cube")}
    )
    return (
        keyed_pairs.join(points_a, "cube_a")
        .join(points_b, "cube_b")
        .filter(_within_radius(col("at"), col("other_at")))
    )


def _count_sparse_neighbours(
    grid_points: DataFrame, adjacent_boxes: DataFrame, min_neighbours: int
) -> DataFrame:
    """For each point in a sparse cube, count the neighbouring `points` per `cube`, including the point itself.

    Neighbours in sparse cubes are listed individually by `other_id`, because their core status is not yet known.
    """
    neighbour_pairs = _find_close_point_pairs(
        adjacent_boxes.filter(col("a.size") <= min_neighbours), grid_points, 0
    )
    sparse_neighbour_id = when(col("b.size") <= min_neighbours, col("other_id"))
    grouped = neighbour_pairs.groupBy(
        "id", col("cube_b").alias("cube"), sparse_neighbour_id.alias("other_id")
    )
    return grouped.agg(count("*").alias("points"))


def _find_connected_cubes(
    core_points: DataFrame, adjacent_boxes: DataFrame
) -> DataFrame:
    """Return the leader id pairs of cubes connected by a pair of neighbouring core points.

    A pair of large boxes is accepted if its sample points are neighbours, and pruned if the gap between the boxes
    exceeds the radius. Otherwise both are subdivided and retested until they are small enough to compare point by point.
    """
    boxes = _build_bounding_boxes(core_points, 0)
    leader_cols = ["leader_a", "leader_b"]
    pairs = _refine_box_pairs(
        adjacent_boxes.filter("a.leader < b.leader"), boxes, halvings=0
    )
    pairs = pairs.withColumns(
        {"leader_a": col("a.leader"), "leader_b": col("b.leader")}
    )
    samples_in_radius = _within_radius(col("a.sample"), col("b.sample"))
    both_large = least("a.size", "b.size") > _SMALL_BOX_LIMIT
    edge_dfs, depth = [], 0
    while True:
        pairs = pin(pairs)
        neighbour_pairs = _find_close_point_pairs(
            pairs.filter(~samples_in_radius & ~both_large), core_points, depth
        )
        edge_dfs.append(
            union_by_name(
                [
                    pairs.filter(samples_in_radius).select(*leader_cols),
                    neighbour_pairs.select(*leader_cols),
                ]
            ).distinct()
        )
        unresolved = pairs.filter(~samples_in_radius & both_large)
        if unresolved.isEmpty():
            return union_by_name(edge_dfs)
        edge_dfs[-1], depth = pin(edge_dfs[-1]), depth + 1
        pairs = _refine_box_pairs(
            unresolved.join(edge_dfs[-1], leader_cols, "left_anti"),
            _build_bounding_boxes(core_points, depth),
            halvings=1,
        )


def _refine_box_pairs(pairs: DataFrame, boxes: DataFrame, halvings: int) -> DataFrame:
    """Replace both boxes of each pair with their child `boxes`, keeping the pairs that may contain neighbours."""
    for side in ("a", "b"):
        child_boxes = boxes.select(
            _parent_cube(col("box.cube"), halvings).alias("whole"),
            col("box").alias(side),
        )
        pairs = (
            pairs.withColumn("whole", col(side)["cube"])
            .drop(side)
            .join(child_boxes, "whole")
            .drop("whole")
        )
    return pairs.filter(_boxes_within_radius())
