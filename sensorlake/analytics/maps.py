"""Spatial analysis of particle levels: radius queries, grids, neighbour comparisons and plume tracking."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    avg,
    ceil,
    col,
    collect_list,
    cos,
    count_distinct,
    degrees,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    radians,
    sequence,
    shiftright,
    size,
    sort_array,
    when,
)

from sensorlake.analytics.common import (
    PARTICLES,
    location_levels,
    outdoor_p_1,
    filter_outdoor_facts,
    regions,
    join_time_dimension,
)
from sensorlake.functions.sphere import EARTH_RADIUS_M, distance_m
from sensorlake.operators.clusters import find_density_clusters
from sensorlake.operators.components import with_component
from sensorlake.operators.frames import join_skewed_aggregate
from sensorlake.operators.neighbours import find_nearest_neighbours
from sensorlake.runtime import pin
from sensorlake.star import StarSchema


def coordinates(star: StarSchema) -> DataFrame:
    """Return the id, latitude and longitude of every location."""
    return star.locations.select("location_id", "latitude", "longitude")


def proximity_series(
    star: StarSchema, latitude: float, longitude: float, radii_km: Sequence[int]
) -> DataFrame:
    """Compute hourly outdoor particle levels within each radius of a point, weighting locations equally."""
    distance_km = (
        distance_m(lit(latitude), lit(longitude), col("latitude"), col("longitude"))
        / 1000
    )
    nearby = star.locations.select("location_id", distance_km.alias("km")).filter(
        col("km") <= max(radii_km)
    )
    per_location = (
        filter_outdoor_facts(star.concentration.join(nearby, "location_id"), star)
        .groupBy("location_id", "time_id", "km")
        .agg(*(avg(name).alias(name) for name in PARTICLES))
    )
    per_radius = per_location.withColumn(
        "radius_km", explode(lit(list(radii_km)))
    ).filter("km <= radius_km")
    return (
        join_time_dimension(per_radius, star, "ts")
        .groupBy("radius_km", "ts")
        .agg(
            F.count("*").alias("location_count"),
            *(avg(name).alias(f"mean_{name}") for name in PARTICLES),
        )
    )


def nearest_locations(star: StarSchema, k: int, max_distance_m: int) -> DataFrame:
    """Find each location's `k` nearest neighbours within `max_distance_m`, ranked from 1."""
    points = coordinates(star).withColumnRenamed("location_id", "id")
    return find_nearest_neighbours(points, k, max_distance_m).withColumnRenamed(
        "id", "location_id"
    )


def location_clusters(
    star: StarSchema, radius_m: int, min_neighbours: int
) -> DataFrame:
    """Cluster locations by density and return each location's point type, cluster and cluster size."""
    points = coordinates(star).withColumnRenamed("location_id", "id")
    assignments = pin(
        find_density_clusters(points, radius_m, min_neighbours).withColumnRenamed(
            "id", "location_id"
        )
    )
    clustered = assignments.dropna(subset="cluster_id")
    noise = assignments.filter(col("cluster_id").isNull())
    cluster_sizes = clustered.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return noise.unionByName(
        join_skewed_aggregate(clustered, cluster_sizes, ["cluster_id"]),
        allowMissingColumns=True,
    )


def grid_daily_map(star: StarSchema, cells_per_degree: Sequence[int]) -> DataFrame:
    """Aggregate the locations' daily outdoor p_1 on square grids at several resolutions."""
    daily_levels = location_levels(star, "day").join(coordinates(star), "location_id")
    resolution = col("cells_per_degree")
    return (
        daily_levels.withColumn(
            "cells_per_degree", explode(lit(list(cells_per_degree)))
        )
        .groupBy(
            "cells_per_degree",
            floor(col("latitude") * resolution).cast("int").alias("lat_cell"),
            floor(col("longitude") * resolution).cast("int").alias("lon_cell"),
            "day",
        )
        .agg(
            F.count("*").alias("location_count"),
            avg("p_1").alias("mean_p_1"),
            F.max("p_1").alias("max_p_1"),
        )
    )


def nodes_near(points: DataFrame, nodes_per_degree: int, radius_km: float) -> DataFrame:
    """Explode each (latitude, longitude) to one row per grid node in `radius_km`, with lat_node, lon_node and `km`."""
    lat = col("latitude")
    lon = col("longitude")
    resolution = nodes_per_degree
    lat_delta = math.degrees(radius_km * 1000 / EARTH_RADIUS_M)
    lon_delta = degrees(asin(math.sin(math.radians(lat_delta)) / cos(radians(lat))))

    def get_node_range(centre: Column, half_width: Column | float) -> Column:
        return sequence(
            floor((centre - half_width) * resolution),
            ceil((centre + half_width) * resolution),
        )

    all_lon_nodes = sequence(lit(0).cast("bigint"), lit(360 * resolution - 1))
    lon_nodes = when(
        F.abs(lat) + lat_delta < 90, get_node_range(lon, lon_delta)
    ).otherwise(all_lon_nodes)
    wrapped_lon_node = (
        pmod(col("lon_node") + 180 * resolution, 360 * resolution) - 180 * resolution
    )
    return (
        points.withColumn("lat_node", explode(get_node_range(lat, lat_delta)))
        .filter(F.abs("lat_node") <= 90 * resolution)
        .withColumn("lon_node", explode(lon_nodes))
        .withColumns(
            {
                "lat_node": col("lat_node").cast("int"),
                "lon_node": wrapped_lon_node.cast("int"),
            }
        )
        .withColumn(
            "km",
            distance_m(
                lat, lon, col("lat_node") / resolution, col("lon_node") / resolution
            )
            / 1000,
        )
        .filter(col("km") <= radius_km)
    )


def interpolated_surface(
    star: StarSchema, nodes_per_degree: int, radius_km: float
) -> DataFrame:
    """Interpolate daily outdoor p_1 at grid nodes by inverse squared distance, clamping distances to at least 1 km."""
    weight = 1 / F.pow(greatest("km", lit(1.0)), 2)
    # Spark's size estimates ignore `explode`, so force a sort-merge join below to avoid broadcasting the weights.
    weights = nodes_near(coordinates(star), nodes_per_degree, radius_km).withColumn(
        "weight", weight
    )
    weighted_mean = F.sum(col("weight") * col("p_1")) / F.sum("weight")
    return (
        location_levels(star, "day")
        .join(weights.hint("merge"), "location_id")
        .groupBy("lat_node", "lon_node", "day")
        .agg(
            F.count("*").alias("location_count"),
            least(greatest(weighted_mean, F.min("p_1")), F.max("p_1")).alias(
                "estimate_p_1"
            ),
        )
    )


def neighbour_outliers(
    star: StarSchema, neighbours: DataFrame, min_neighbours: int, factor: float
) -> DataFrame:
    """Label each location's daily outdoor p_1 'high', 'low' or 'normal' against the median of its few `neighbours`."""
    levels = location_levels(star, "day")
    neighbour_levels = levels.select(
        col("location_id").alias("neighbour_id"), "day", col("p_1").alias("other")
    )
    values, count = col("values"), size("values")
    median = (
        get(values, shiftright(count - 1, 1)) + get(values, shiftright(count, 1))
    ) / 2
    neighbour_arrays = (
        neighbours.join(neighbour_levels, "neighbour_id")
        .groupBy("location_id", "day")
        .agg(sort_array(collect_list("other")).alias("values"))
        .filter(count >= min_neighbours)
    )
    level = col("p_1")
    label = (
        when(level > factor * median, "high")
        .when(factor * level < median, "low")
        .otherwise("normal")
    )
    return levels.join(neighbour_arrays, ["location_id", "day"]).select(
        "location_id",
        "day",
        level.alias("mean_p_1"),
        count.cast("bigint").alias("neighbour_count"),
        median.alias("neighbour_median"),
        label.alias("verdict"),
    )


def pollution_plumes(star: StarSchema, threshold: float) -> DataFrame:
    """Find spatiotemporal connected components of one-degree cells whose hourly outdoor p_1 exceeds `threshold`."""
    cells = regions(star, degrees=1)
    hour = col("time_id")
    lat = col("lat_cell")
    lon = col("lon_cell")
    levels = (
        outdoor_p_1(star)
        .join(cells, "location_id")
        .groupBy(hour, lat, lon)
        .agg(avg("p_1").alias("p_1"))
    )
    exceedances = pin(
        join_time_dimension(
            levels.filter(col("p_1") > threshold), star, "ts"
        ).withColumn("node", _encode_cell_hour(hour, lat, lon))
    )

    antimeridian_neighbour = when(lon == 179, -180).when(lon == -180, 179)
    adjacent = (
        exceedances.withColumn("next_hour", explode(array(hour, hour + 1)))
        .withColumn("next_lat", explode(array(lat - 1, lat, lat + 1)))
        .withColumn(
            "next_lon", explode(array(lon - 1, lon, lon + 1, antimeridian_neighbour))
        )
        .select(
            "node",
            _encode_cell_hour(col("next_hour"), col("next_lat"), col("next_lon")).alias(
                "other"
            ),
        )
    )
    edges = adjacent.filter("other > node").join(
        exceedances.select(col("node").alias("other")), "other", "left_semi"
    )
    plumes = with_component(exceedances, "node", edges, "plume").groupBy("plume")
    return plumes.agg(
        F.min("ts").alias("start_ts"),
        min_by(lat, "node").alias("lat_cell"),
        min_by(lon, "node").alias("lon_cell"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("cell_hours"),
        count_distinct(lat, lon).alias("cell_count"),
        F.max("p_1").alias("peak_p_1"),
    ).drop("plume")


def _encode_cell_hour(hour: Column, lat_cell: Column, lon_cell: Column) -> Column:
    """Encode a cell and hour as an id ordered by hour, latitude and longitude, with headroom at the grid boundaries."""
    return (hour * 1000 + lat_cell) * 1000 + lon_cell
