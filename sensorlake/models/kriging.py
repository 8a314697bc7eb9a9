"""Hourly gridded particle estimates with uncertainty, using local space-time kriging.

log(1 + p_1) at a grid node is modelled as the hourly network-wide trend plus a smooth field whose covariance decays
exponentially in space and time. Observations add a local error that decreases with the node's location count. They are
averaged per node first, so the size of each kriging system is bounded by the grid alone.

Optical sensors overestimate in humid air, so the local humidity effect is removed first to avoid mapping fog as smoke.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asin,
    avg,
    broadcast,
    ceil,
    col,
    cos,
    count,
    degrees,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log1p,
    pi,
    pmod,
    radians,
    regr_slope,
    sequence,
    sin,
    sqrt,
    struct,
    transform,
    var_pop,
    when,
    zeroifnull,
)

from sensorlake.analytics.common import location_levels, filter_outdoor_facts
from sensorlake.functions.clock import hour_start
from sensorlake.functions.sphere import EARTH_RADIUS_M, arc_m, distance_m
from sensorlake.models.linear import log_level_to_p_1
from sensorlake.runtime import fixed_task_count, pin
from sensorlake.star import StarSchema

NODES_PER_DEGREE = 2
_LONGITUDE_NODE_COUNT = 360 * NODES_PER_DEGREE
_NODE_HOUR_KEY = ["lat_node", "lon_node", "time_id"]
# Each task interpolates one tile of nodes for one day, using observations in the tile and a surrounding margin. The
# margin covers the search radius at any latitude and is at least two nodes, so a small radius does not hurt accuracy.
_TILE, _LEAST_MARGIN, _HOURS = 4, 2, 24
# Space-time lags (north, east, hours) used to estimate the covariance.
_LAGS = (
    (0, 0, 0),
    (0, 0, 1),
    (0, 1, 0),
    (1, 0, 0),
    (0, 1, 1),
    (1, 0, 1),
    (0, 3, 0),
    (3, 0, 0),
    (0, 6, 0),
    (6, 0, 0),
)
# Fallback for networks too sparse to fit, and limits that keep the kriging systems well conditioned.
_DEFAULT_RANGE_KM = 200.0
_MIN_VARIANCE = 0.01
_MAX_PERSISTENCE = 0.99
# Z-score for a two-sided 90 percent interval.
_Z_90 = 1.645
_KRIGING_SCHEMA = "lat_node bigint, lon_node bigint, time_id bigint, location_count bigint, level double, variance double"


@dataclass(frozen=True)
class Covariance:
    """Covariance parameters: spatial range, plus variance and hourly autocorrelation of the field and location error."""

    field_variance: float
    range_km: float
    field_persistence: float
    local_variance: float
    local_persistence: float


def surface_with_uncertainty(star: StarSchema, radius_km: float) -> DataFrame:
    """Estimate hourly p_1 with two 90 percent intervals for each grid node within `radius_km` of an observed node.

    `low_p_1` and `high_p_1` are the prediction interval for a location at the node, and `log_sd` is its log-scale
    standard deviation. `field_low_p_1` and `field_high_p_1` bound the smooth field, excluding local error and humidity
    effects. `sensor_benefit` is the reduction in field variance from adding one sensor at the node.
    """
    observations_df, humidity_effect_variance = adjust_to_mean_humidity(
        node_observations(star), node_humidity(star)
    )
    covariance = fit_covariance(observations_df)
    level = col("level")
    variance = col("variance")
    predictive_variance = (
        variance + covariance.local_variance + humidity_effect_variance
    )
    bounds = (
        log_level_to_p_1(level + sign * _Z_90 * sqrt(interval_variance)).alias(
            f"{prefix}{side}_p_1"
        )
        for prefix, interval_variance in (
            ("", predictive_variance),
            ("field_", variance),
        )
        for side, sign in (("low", -1), ("high", 1))
    )
    return krige(observations_df, covariance, radius_km).select(
        (col("lat_node") / NODES_PER_DEGREE).alias("latitude"),
        (col("lon_node") / NODES_PER_DEGREE - 180).alias("longitude"),
        hour_start(col("time_id")).alias("ts"),
        "location_count",
        log_level_to_p_1(level).alias("estimate_p_1"),
        *bounds,
        sqrt(predictive_variance).alias("log_sd"),
        (variance * variance / predictive_variance).alias("sensor_benefit"),
    )


def node_observations(star: StarSchema) -> DataFrame:
    """Aggregate outdoor p_1 by node and hour into `location_count`, the network-wide `trend` and the node's `anomaly`."""
    nodes_df = pin(
        location_levels(star, "time_id")
        .join(_nearest_nodes(star), "location_id")
        .groupBy(_NODE_HOUR_KEY)
        .agg(count("*").alias("location_count"), avg(log1p("p_1")).alias("level"))
    )
    # Small enough to broadcast: one row per calendar hour.
    trend_df = broadcast(nodes_df.groupBy("time_id").agg(avg("level").alias("trend")))
    return (
        nodes_df.join(trend_df, "time_id")
        .withColumn("anomaly", col("level") - col("trend"))
        .drop("level")
    )


def node_humidity(star: StarSchema) -> DataFrame:
    """Return the mean outdoor `humidity` across locations for each node and hour."""
    avg_humidity = avg("humidity").alias("humidity")
    locations_df = (
        filter_outdoor_facts(star.temperature, star)
        .groupBy("location_id", "time_id")
        .agg(avg_humidity)
    )
    return (
        locations_df.join(_nearest_nodes(star), "location_id")
        .groupBy(_NODE_HOUR_KEY)
        .agg(avg_humidity)
    )


def adjust_to_mean_humidity(
    observations_df: DataFrame, humidity_df: DataFrame
) -> tuple[DataFrame, float]:
    """Return the observations adjusted to each hour's mean humidity, and the variance removed by the adjustment.

    Rows with null humidity are unchanged. No rows are adjusted unless the fitted humidity slope is positive.
    """
    # Each hourly window partition is bounded by the grid size.
    humidity_anomaly = col("humidity") - avg("humidity").over(
        Window.partitionBy("time_id")
    )
    joined_df = pin(
        observations_df.join(humidity_df, _NODE_HOUR_KEY, "left").withColumn(
            "damp", humidity_anomaly
        )
    )
    slope, variance = joined_df.agg(
        greatest(regr_slope("anomaly", "damp"), lit(0.0)), var_pop("damp")
    ).first()
    adjusted_df = joined_df.withColumn(
        "anomaly", col("anomaly") - slope * zeroifnull("damp")
    )
    return adjusted_df.select(observations_df.columns), slope**2 * (variance or 0.0)


def _nearest_nodes(star: StarSchema) -> DataFrame:
    return star.locations.select(
        "location_id",
        floor(col("latitude") * NODES_PER_DEGREE + 0.5).alias("lat_node"),
        (
            floor((col("longitude") + 180) * NODES_PER_DEGREE + 0.5)
            % _LONGITUDE_NODE_COUNT
        ).alias("lon_node"),
    )


def fit_covariance(observations_df: DataFrame) -> Covariance:
    """Fit the covariance model to mean anomaly products at fixed lags. Each lag needs only an equi-join."""
    offsets = array(*(struct(*map(lit, lag)) for lag in _LAGS))
    lags = offsets.cast("array<struct<north: int, east: int, hours: int>>")
    lat = col("lat_node") / NODES_PER_DEGREE
    step = 1 / NODES_PER_DEGREE
    shifted_df = observations_df.select("*", inline(lags)).select(
        "north",
        "east",
        "hours",
        (col("lat_node") + col("north")).alias("lat_node"),
        ((col("lon_node") + col("east")) % _LONGITUDE_NODE_COUNT).alias("lon_node"),
        (col("time_id") + col("hours")).alias("time_id"),
        col("anomaly").alias("partner"),
        (
            distance_m(lat, lit(0.0), lat + col("north") * step, col("east") * step)
            / 1000
        ).alias("km"),
    )
    moments_df = (
        shifted_df.join(observations_df, _NODE_HOUR_KEY)
        .groupBy("north", "east", "hours")
        .agg(
            count("*").alias("pairs"),
            avg("km").alias("km"),
            avg(col("anomaly") * col("partner")).alias("product"),
            avg(1 / col("location_count")).alias("sparseness"),
        )
    )
    return _match_moments(
        {(row.north, row.east, row.hours): row for row in moments_df.collect()}
    )


def krige(
    observations_df: DataFrame, covariance: Covariance, radius_km: float
) -> DataFrame:
    """Estimate `level` and `variance` per node and hour from nearby observations in the current and previous hour."""

    def get_tile_range(node_col: str, margin_rad: Column) -> Column:
        margin = greatest(
            ceil(degrees(margin_rad) * NODES_PER_DEGREE), lit(_LEAST_MARGIN)
        )
        return sequence(
            *(floor((col(node_col) + shift) / _TILE) for shift in (-margin, margin))
        )

    def krige_group(key: tuple, table: pa.Table) -> pa.Table:
        return _krige_tile(
            *(part.as_py() for part in key), table, covariance, radius_km
        )

    day_bounds = (floor((col("time_id") + shift) / _HOURS) for shift in (0, 1))
    radius_rad = arc_m(lit(radius_km * 1000.0)) / EARTH_RADIUS_M
    lat = radians(F.abs("lat_node") / NODES_PER_DEGREE)
    lon_margin = when(
        lat + radius_rad < pi() / 2, asin(sin(radius_rad) / cos(lat))
    ).otherwise(pi())
    lon_tiles = transform(
        get_tile_range("lon_node", lon_margin),
        lambda tile: pmod(tile, lit(_LONGITUDE_NODE_COUNT // _TILE)),
    )
    tiled_df = (
        observations_df.withColumn(
            "lat_tile", explode(get_tile_range("lat_node", radius_rad))
        )
        .withColumn("lon_tile", explode(array_distinct(lon_tiles)))
        .withColumn("day_no", explode(sequence(*day_bounds)))
    )
    # Rows are small but compute-heavy, so use a fixed partition count rather than one based on data size.
    group_keys = ("lat_tile", "lon_tile", "day_no")
    num_partitions = fixed_task_count(observations_df.sparkSession)
    estimates_df = (
        tiled_df.repartition(num_partitions, *group_keys)
        .groupBy(*group_keys)
        .applyInArrow(krige_group, _KRIGING_SCHEMA)
    )
    return estimates_df.filter(F.abs("lat_node") <= 90 * NODES_PER_DEGREE)


def _match_moments(moments: Mapping[tuple, Row]) -> Covariance:
    """Fit by moment matching: attribute covariance between nodes to the field and residual variance to local error."""

    def mean_product(*lags: tuple, default: float) -> float:
        products = [moments[lag].product for lag in lags if lag in moments]
        return max(sum(products) / len(products), 1e-9) if products else default

    total_var = max(mean_product((0, 0, 0), default=0.0), _MIN_VARIANCE)
    field_var, range_km = _fit_decay(
        [row for row in moments.values() if row.hours == 0], total_var
    )
    lagged_cov = mean_product((0, 1, 1), (1, 0, 1), default=_MAX_PERSISTENCE)
    persistence = min(
        lagged_cov / mean_product((0, 1, 0), (1, 0, 0), default=1.0), _MAX_PERSISTENCE
    )
    local_persistence = (
        mean_product((0, 0, 1), default=0.0) - persistence * field_var
    ) / (total_var - field_var)
    return Covariance(
        field_variance=field_var,
        range_km=range_km,
        field_persistence=persistence,
        local_variance=(total_var - field_var)
        / (moments[0, 0, 0].sparseness if moments else 1.0),
        local_persistence=min(max(local_persistence, 0.0), _MAX_PERSISTENCE),
    )


def _fit_decay(moments: Sequence[Row], total_var: float) -> tuple[float, float]:
    """Estimate the field's variance and range from a linear fit of log covariance against distance."""
    spatial_moments = [
        (row.km, row.product, row.pairs)
        for row in moments
        if row.km > 1 and row.product > 0
    ]
    if len(spatial_moments) < 3:
        return total_var / 2, _DEFAULT_RANGE_KM
    distances_km, covariances, pair_counts = np.array(spatial_moments).T
    slope, intercept = np.polyfit(
        distances_km, np.log(covariances), 1, w=np.sqrt(pair_counts)
    )
    decay = np.clip(-slope, 0.1 / _DEFAULT_RANGE_KM, 10 / _DEFAULT_RANGE_KM)
    return float(np.clip(np.exp(intercept), 0.1 * total_var, 0.9 * total_var)), float(
        1 / decay
    )


def _krige_tile(
    lat_tile: int,
    lon_tile: int,
    day_no: int,
    table: pa.Table,
    model: Covariance,
    radius_km: float,
) -> pa.Table:
    """Batch-solve the hourly kriging systems for one tile and day. Input hour 0 is the previous day's last hour."""
    columns = {name: table[name].to_numpy() for name in table.column_names}
    sites, site_idx = np.unique(
        np.c_[columns["lat_node"], columns["lon_node"]], axis=0, return_inverse=True
    )
    input_hour = columns["time_id"] - day_no * _HOURS + 1
    (counts, anomalies), trend = np.zeros((2, _HOURS + 1, len(sites))), np.zeros(
        _HOURS + 1
    )
    counts[input_hour, site_idx] = columns["location_count"]
    anomalies[input_hour, site_idx] = columns["anomaly"]
    trend[input_hour] = columns["trend"]
    nodes = np.indices((_TILE, _TILE)).reshape(2, -1).T + (
        lat_tile * _TILE,
        lon_tile * _TILE,
    )
    site_node_km = _chord_distances_km(sites, nodes)

    def stack_with_lag(values: np.ndarray) -> np.ndarray:
        return np.hstack([values[1:], values[:-1]])

    def expand_to_space_time(persistence: float, spatial: np.ndarray) -> np.ndarray:
        return np.kron([[1, persistence], [persistence, 1]], spatial)

    def compute_field_cov(distances_km: np.ndarray) -> np.ndarray:
        return model.field_variance * np.exp(-distances_km / model.range_km)

    # Missing observations get a very large error so that their kriging weight is effectively zero.
    error_sd = np.sqrt(model.local_variance / np.maximum(stack_with_lag(counts), 1e-12))
    has_data = stack_with_lag(counts) > 0
    error_corr = expand_to_space_time(model.local_persistence, np.eye(len(sites))) * (
        has_data[:, :, None] & has_data[:, None, :]
    )
    error_cov = (
        np.maximum(error_corr, np.eye(2 * len(sites)))
        * error_sd[:, :, None]
        * error_sd[:, None, :]
    )
    obs_cov = (
        expand_to_space_time(
            model.field_persistence,
            compute_field_cov(_chord_distances_km(sites, sites)),
        )
        + error_cov
    )
    cross_cov = np.vstack(
        [
            compute_field_cov(site_node_km),
            model.field_persistence * compute_field_cov(site_node_km),
        ]
    )
    weights = np.linalg.solve(obs_cov, cross_cov[None])

    is_same_node = (sites[:, None] == nodes[None]).all(axis=2)
    hour_idx, node_idx = np.nonzero(counts[1:] @ (site_node_km <= radius_km))
    return pa.table(
        {
            "lat_node": nodes[node_idx, 0],
            "lon_node": nodes[node_idx, 1],
            "time_id": day_no * _HOURS + hour_idx,
            "location_count": (counts[1:] @ is_same_node)[hour_idx, node_idx].astype(
                np.int64
            ),
            "level": trend[1:][hour_idx]
            + np.einsum("hon,ho->hn", weights, stack_with_lag(anomalies))[
                hour_idx, node_idx
            ],
            "variance": np.maximum(
                model.field_variance - (weights * cross_cov).sum(axis=1), 0.0
            )[hour_idx, node_idx],
        }
    )


def _chord_distances_km(
    source_nodes: np.ndarray, target_nodes: np.ndarray
) -> np.ndarray:
    """Return pairwise chord distances between grid nodes, which keep the covariance valid anywhere on the globe."""

    def to_unit_vectors(nodes: np.ndarray) -> np.ndarray:
        lat, lon = np.radians(nodes.T / NODES_PER_DEGREE)
        return np.c_[np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]

    return (
        np.linalg.norm(
            to_unit_vectors(source_nodes)[:, None]
            - to_unit_vectors(target_nodes)[None],
            axis=2,
        )
        * EARTH_RADIUS_M
        / 1000
    )
