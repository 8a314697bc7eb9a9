"""Air-quality and network reports over the whole warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sensorlake.analytics import areas, faults, lags, maps, network, series, sketches
from sensorlake.runtime import new_scratch_path
from sensorlake.sources.snapshot import open_star_schema

# The daily limit for coarse particles in the EU air quality directive, in micrograms per cubic metre.
DAILY_LIMIT = 50.0


def city_daily_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily outdoor particle levels per city, weighting each location equally."""
    return areas.city_daily_air(open_star_schema(spark, data_dir))


def city_daily_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily outdoor temperature range, humidity, pressure and frost hours per city."""
    return areas.city_daily_climate(open_star_schema(spark, data_dir))


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly particle totals from city level to the whole network."""
    return areas.area_rollup(open_star_schema(spark, data_dir))


def most_polluted_cities(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the most polluted cities per country and month."""
    return areas.most_polluted_cities(open_star_schema(spark, data_dir), top)


def local_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's daily profile of outdoor particle levels by local hour."""
    return areas.local_time_profile(open_star_schema(spark, data_dir))


def country_percentiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 90, 98)
) -> DataFrame:
    """Compute exact monthly percentiles of hourly outdoor particle values per country."""
    return areas.country_percentiles(
        open_star_schema(spark, data_dir),
        {f"p{percent}": percent / 100 for percent in percents},
    )


def indoor_outdoor_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each indoor particle sensor with the outdoor level in its city."""
    return areas.indoor_outdoor_ratio(open_star_schema(spark, data_dir))


def proximity_series(
    spark: SparkSession,
    data_dir: str,
    latitude: float = 50.125,
    longitude: float = 8.625,
    radii_km: Sequence[int] = (5, 50, 500),
) -> DataFrame:
    """Compute hourly outdoor particle levels within each given radius of a point."""
    return maps.proximity_series(
        open_star_schema(spark, data_dir), latitude, longitude, radii_km
    )


def nearest_locations(
    spark: SparkSession, data_dir: str, count: int = 5, max_distance_m: int = 50_000
) -> DataFrame:
    """Find each location's nearest neighbours."""
    return maps.nearest_locations(
        open_star_schema(spark, data_dir), count, max_distance_m
    )


def neighbour_outliers(
    spark: SparkSession, data_dir: str, min_neighbours: int = 3, factor: float = 3.0
) -> DataFrame:
    """Compare each location's daily particle level with its nearest neighbours to detect outliers."""
    neighbours = nearest_locations(spark, data_dir)
    return maps.neighbour_outliers(
        open_star_schema(spark, data_dir), neighbours, min_neighbours, factor
    )


def location_clusters(
    spark: SparkSession, data_dir: str, radius_m: int = 1000, min_neighbours: int = 2
) -> DataFrame:
    """Cluster locations by spatial density, regardless of city boundaries."""
    return maps.location_clusters(
        open_star_schema(spark, data_dir), radius_m, min_neighbours
    )


def grid_daily_map(
    spark: SparkSession, data_dir: str, cells_per_degree: Sequence[int] = (1, 4, 16)
) -> DataFrame:
    """Aggregate daily outdoor particle levels at several grid resolutions for a zoomable map."""
    return maps.grid_daily_map(open_star_schema(spark, data_dir), cells_per_degree)


def interpolated_surface(
    spark: SparkSession,
    data_dir: str,
    nodes_per_degree: int = 4,
    radius_km: float = 30.0,
) -> DataFrame:
    """Interpolate daily particle levels between sensors using inverse-distance weighting."""
    return maps.interpolated_surface(
        open_star_schema(spark, data_dir), nodes_per_degree, radius_km
    )


def pollution_plumes(
    spark: SparkSession, data_dir: str, threshold: float = DAILY_LIMIT
) -> DataFrame:
    """Detect regional pollution events as connected components in space and time."""
    return maps.pollution_plumes(open_star_schema(spark, data_dir), threshold)


def limit_exceedance_days(
    spark: SparkSession, data_dir: str, limit: float = DAILY_LIMIT, min_hours: int = 18
) -> DataFrame:
    """Report the local days on which the outdoor particle mean exceeded `limit`, per location and year."""
    return series.limit_exceedance_days(
        open_star_schema(spark, data_dir), limit, min_hours
    )


def rolling_day_means(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Return every hourly particle row with its sensor's rolling means over a trailing window."""
    return series.rolling_means(open_star_schema(spark, data_dir), hours)


def pollution_episodes(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DAILY_LIMIT,
    min_hours: int = 3,
) -> DataFrame:
    """Find periods of sustained high outdoor particle levels at each location."""
    return series.pollution_episodes(
        open_star_schema(spark, data_dir), threshold, min_hours
    )


def fill_hourly_gaps(
    spark: SparkSession, data_dir: str, max_gap_hours: int = 3
) -> DataFrame:
    """Fill short gaps in each sensor's hourly particle series by interpolation."""
    return series.fill_hourly_gaps(open_star_schema(spark, data_dir), max_gap_hours)


def city_lead_lag(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = 500.0,
    max_lag: int = 12,
    min_hours: int = 48,
) -> DataFrame:
    """Cross-correlate nearby cities' hourly particle levels at different lags to find leading indicators."""
    return lags.city_lead_lag(
        open_star_schema(spark, data_dir), radius_km, max_lag, min_hours
    )


def sensor_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sensor's data completeness and outages over the loaded hours."""
    return network.sensor_uptime(open_star_schema(spark, data_dir))


def network_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report network growth and churn per day and sensor type."""
    return network.network_activity(open_star_schema(spark, data_dir))


def station_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations that share sensors, so time series can be tracked across relocations."""
    return network.station_lineage(open_star_schema(spark, data_dir))


def colocated_sensor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each particle sensor deviates from the others at its location."""
    return faults.colocated_agreement(open_star_schema(spark, data_dir))


def sensor_gain_calibration(
    spark: SparkSession, data_dir: str, sweeps: int = 5, min_group_size: int = 3
) -> DataFrame:
    """Estimate each outdoor particle sensor's multiplicative gain relative to its city's level."""
    return faults.sensor_gains(
        open_star_schema(spark, data_dir), sweeps, min_group_size
    )


def approx_active_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per country and day, then use them to estimate distinct active locations by day, month and year."""
    sketch_table = sketches.location_sketch_table(
        spark, new_scratch_path(spark, "location-sketches")
    )
    sketch_table.replace(
        sketches.daily_location_sketches(open_star_schema(spark, data_dir))
    )
    return sketches.active_locations(sketch_table.read())
