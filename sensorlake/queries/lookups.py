"""Common warehouse lookup queries. Dates are in UTC and formatted as YYYY-MM-DD."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sensorlake.analytics import lookups
from sensorlake.analytics.lookups import FactFilter
from sensorlake.sources.snapshot import open_star_schema


def locations_by_country(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Count the locations with particle measurements in a given year, by country."""
    return lookups.count_locations(
        open_star_schema(spark, data_dir), FactFilter(year=year), by="country"
    )


def locations_by_city(
    spark: SparkSession, data_dir: str, year: int = 2023, country: str = "Germany"
) -> DataFrame:
    """Count the locations with particle measurements in a given year and country, by city."""
    return lookups.count_locations(
        open_star_schema(spark, data_dir),
        FactFilter(year=year, country=country),
        by="city",
    )


def sensors_for_city(
    spark: SparkSession,
    data_dir: str,
    country: str = "Germany",
    city: str = "Frankfurt",
    day: str = "2023-04-08",
) -> DataFrame:
    """Return the particle sensor types and locations that were active in a city on a given day."""
    parsed_day = date.fromisoformat(day)
    fact_filter = FactFilter.of_day(
        parsed_day, year=parsed_day.year, country=country, city=city
    )
    return lookups.active_sensor_types(open_star_schema(spark, data_dir), fact_filter)


def location_series(
    spark: SparkSession,
    data_dir: str,
    location_id: int = 328,
    day: str = "2023-04-08",
    limit: int = 100,
) -> DataFrame:
    """Return the first `limit` hourly particle rows for a location on a given day."""
    fact_filter = FactFilter.of_day(date.fromisoformat(day), location_id=location_id)
    return lookups.particle_series(
        open_star_schema(spark, data_dir), fact_filter, limit
    ).drop("latitude", "longitude")


def city_series(
    spark: SparkSession,
    data_dir: str,
    country: str = "Germany",
    city: str = "Leverkusen",
    day: str = "2023-03-20",
    limit: int = 100,
) -> DataFrame:
    """Return the first `limit` hourly particle rows for a city on a given day, with coordinates."""
    fact_filter = FactFilter.of_day(date.fromisoformat(day), country=country, city=city)
    return lookups.particle_series(
        open_star_schema(spark, data_dir), fact_filter, limit
    )


def combined_series(
    spark: SparkSession,
    data_dir: str,
    location_id: int = 66068,
    day: str = "2023-04-08",
    coalesce_time: bool = False,
) -> DataFrame:
    """Join a location's particle and climate values for a given day."""
    fact_filter = FactFilter.of_day(date.fromisoformat(day), location_id=location_id)
    return lookups.combined_series(
        open_star_schema(spark, data_dir), fact_filter, coalesce_time
    )


def loaded_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every hour loaded into the warehouse, newest first."""
    return lookups.loaded_hours(open_star_schema(spark, data_dir))


def star_join_facts(
    spark: SparkSession, data_dir: str, view: str = "star_join_facts"
) -> DataFrame:
    """Denormalize the star schema into one wide table and register it as the temporary view `view`."""
    wide_facts = lookups.wide_facts(open_star_schema(spark, data_dir))
    wide_facts.createOrReplaceTempView(view)
    return wide_facts


def align_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join particle and climate facts on location and hour across the whole warehouse."""
    return lookups.aligned_facts(open_star_schema(spark, data_dir))
