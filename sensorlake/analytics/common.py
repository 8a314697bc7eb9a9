"""Filters, joins and partial aggregates shared by the reports.

Reports pre-aggregate facts per location before joining addresses, so a high-volume location doesn't skew the join.
Dimensions have no broadcast hints: Spark broadcasts them when they are small enough and shuffles them otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, try_divide

from sensorlake.operators.frames import join_skewed_aggregate
from sensorlake.star import StarSchema

CITY = ("country", "state", "city")
MONTH = ("cal_year", "cal_month")
PARTICLES = ("p_1", "p_2")
REGION = ("lat_cell", "lon_cell")
SERIES = ("location_id", "sensor_id")


def outdoor_sensors(star: StarSchema) -> DataFrame:
    """Return the ids of sensors that are not flagged as indoor."""
    return star.sensors.filter(~col("is_indoor")).select("sensor_id")


def filter_outdoor_facts(facts: DataFrame, star: StarSchema) -> DataFrame:
    """Keep only facts from outdoor sensors."""
    return facts.join(outdoor_sensors(star), "sensor_id")


def join_time_dimension(df: DataFrame, star: StarSchema, *columns: str) -> DataFrame:
    """Inner join the time dimension on `time_id`, keeping only loaded hours and adding the given `columns`."""
    return df.join(star.hours.select("time_id", *columns), "time_id")


def get_location_addresses(star: StarSchema, *required_columns: str) -> DataFrame:
    """Return the country, state and city of locations whose `required_columns` are neither null nor empty."""
    addresses = star.locations.select("location_id", *CITY)
    for name in required_columns:
        addresses = addresses.filter(col(name) != "")
    return addresses


def get_location_city_ids(star: StarSchema) -> DataFrame:
    """Map each location with a known city to its `city_id`, the lowest location_id in that city."""
    addresses = get_location_addresses(star, "city")
    city_ids = addresses.groupBy(*CITY).agg(F.min("location_id").alias("city_id"))
    return join_skewed_aggregate(addresses, city_ids, CITY).select(
        "location_id", "city_id"
    )


def regions(star: StarSchema, degrees: int) -> DataFrame:
    """Assign each location to a square grid cell that is `degrees` wide."""
    lat_cell, lon_cell = (
        floor(col(name) / degrees).cast("int") for name in ("latitude", "longitude")
    )
    return star.locations.select("location_id", lat_cell, lon_cell).toDF(
        "location_id", *REGION
    )


def outdoor_p_1(star: StarSchema) -> DataFrame:
    """Return outdoor particle facts with a non-null p_1."""
    return filter_outdoor_facts(star.concentration.filter(col("p_1").isNotNull()), star)


def location_levels(star: StarSchema, *period: str) -> DataFrame:
    """Compute mean outdoor `p_1` per location and `period`, given as 'day' or time dimension columns."""
    time_columns = [name for name in period if name not in star.concentration.columns]
    return (
        join_time_dimension(outdoor_p_1(star), star, *time_columns)
        .groupBy("location_id", *period)
        .agg(avg("p_1").alias("p_1"))
    )


def partial_means(measures: Sequence[str]) -> list[Column]:
    """Build sum and count aggregates that `merged_means` combines into row-weighted means at any coarser grain."""
    return [
        agg
        for name in measures
        for agg in (F.sum(name).alias(f"sum_{name}"), count(name).alias(f"n_{name}"))
    ]


def merged_means(measures: Sequence[str]) -> list[Column]:
    """Build `mean_<measure>` aggregates from the sums and counts produced by `partial_means`."""
    return [
        try_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}")).alias(f"mean_{name}")
        for name in measures
    ]
