"""Air quality and climate reports by city, state and country."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    grouping,
    hour,
    lit,
    pmod,
    try_divide,
    weekday,
    when,
)

from sensorlake.analytics.common import (
    CITY,
    MONTH,
    PARTICLES,
    location_levels,
    merged_means,
    get_location_addresses,
    outdoor_p_1,
    filter_outdoor_facts,
    partial_means,
    join_time_dimension,
)
from sensorlake.functions import bits
from sensorlake.functions.clock import is_weekend, local_time
from sensorlake.model import TEMPERATURE
from sensorlake.operators.frames import join_skewed_aggregate, top_per_key
from sensorlake.operators.quantiles import exact_quantiles
from sensorlake.star import StarSchema


def city_daily_air(star: StarSchema) -> DataFrame:
    """Aggregate outdoor particle levels per city and UTC day, weighting locations equally regardless of sensor count."""
    per_location = (
        join_time_dimension(filter_outdoor_facts(star.concentration, star), star)
        .groupBy("location_id", "day")
        .agg(
            count("*").alias("rows"),
            F.max("p_1").alias("peak"),
            *(avg(name).alias(name) for name in PARTICLES),
        )
    )
    return (
        per_location.join(
            get_location_addresses(star, "country", "city"), "location_id"
        )
        .groupBy(*CITY, "day")
        .agg(
            count("*").alias("location_count"),
            F.sum("rows").alias("fact_rows"),
            *(avg(name).alias(f"mean_{name}") for name in PARTICLES),
            F.max("peak").alias("max_p_1"),
        )
    )


def city_daily_climate(star: StarSchema) -> DataFrame:
    """Compute the outdoor temperature range, climate means and frost hours per city and UTC day."""
    frost_hour = when(col("temperature") < 0, pmod("time_id", lit(24)))
    per_sensor = (
        join_time_dimension(star.temperature.withColumn("frost_hour", frost_hour), star)
        .groupBy("location_id", "sensor_id", "day")
        .agg(
            F.min("temperature").alias("lowest"),
            F.max("temperature").alias("highest"),
            coalesce(bits.collect("frost_hour"), lit(0)).alias("frost"),
            *partial_means(TEMPERATURE.attributes),
        )
    )
    mean_temperature, *other_means = merged_means(TEMPERATURE.attributes)
    return (
        filter_outdoor_facts(per_sensor, star)
        .join(get_location_addresses(star, "country", "city"), "location_id")
        .groupBy(*CITY, "day")
        .agg(
            count_distinct("sensor_id").alias("sensor_count"),
            F.min("lowest").alias("min_temperature"),
            mean_temperature,
            F.max("highest").alias("max_temperature"),
            *other_means,
            bit_count(bit_or("frost")).cast("bigint").alias("frost_hours"),
        )
    )


def area_rollup(star: StarSchema) -> DataFrame:
    """Roll up monthly particle statistics by city, state, country and whole network. Rolled-up columns are null."""
    per_sensor = (
        join_time_dimension(star.concentration, star, *MONTH)
        .groupBy("location_id", "sensor_id", *MONTH)
        .agg(count("*").alias("rows"), *partial_means(PARTICLES))
    )
    grouping_sets = [[*MONTH, *CITY[:depth]] for depth in range(len(CITY) + 1)]
    area_level = coalesce(
        *(when(grouping(name) == 0, name) for name in reversed(CITY)), lit("all")
    )
    totals = (
        per_sensor.join(get_location_addresses(star), "location_id")
        .groupingSets(grouping_sets, *MONTH, *CITY)
        .agg(
            F.sum("rows").alias("fact_rows"),
            count_distinct("location_id").alias("location_count"),
            count_distinct("sensor_id").alias("sensor_count"),
            *merged_means(PARTICLES),
            area_level.alias("area_level"),
        )
    )
    return totals.select("area_level", *totals.columns[:-1])


def most_polluted_cities(star: StarSchema, top_n: int) -> DataFrame:
    """Return the `top_n` cities per country and month, ranked by outdoor p_1 averaged over their locations."""
    cities = (
        location_levels(star, *MONTH)
        .join(get_location_addresses(star, "country", "city"), "location_id")
        .groupBy(*MONTH, *CITY)
        .agg(count("*").alias("location_count"), avg("p_1").alias("mean_p_1"))
    )
    # Round to six decimals so that floating-point summation order doesn't break ties.
    order_by = [F.round("mean_p_1", 6).desc(), "state", "city"]
    ranked = top_per_key(cities, [*MONTH, "country"], order_by, top_n, "city_rank")
    return ranked.select(
        *MONTH, "country", "city_rank", "state", "city", "location_count", "mean_p_1"
    )


def local_time_profile(star: StarSchema) -> DataFrame:
    """Compute mean outdoor particle levels per country and local hour, separately for weekdays and weekends."""
    timezones = star.locations.filter(col("timezone").isNotNull()).select(
        "location_id", "country", "timezone"
    )
    per_hour = (
        filter_outdoor_facts(star.concentration, star)
        .join(timezones, "location_id")
        .groupBy("country", "timezone", "time_id")
        .agg(count("*").alias("rows"), *partial_means(PARTICLES))
    )
    local_ts = local_time(col("ts"), col("timezone"))
    return (
        join_time_dimension(per_hour, star, "ts")
        .groupBy(
            "country",
            is_weekend(weekday(local_ts)).alias("local_weekend"),
            hour(local_ts).alias("local_hour"),
        )
        .agg(F.sum("rows").alias("fact_rows"), *merged_means(PARTICLES))
    )


def country_percentiles(
    star: StarSchema, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles of the hourly outdoor particle values per country, month and measure."""
    facts = join_time_dimension(
        filter_outdoor_facts(star.concentration, star), star, *MONTH
    ).join(get_location_addresses(star, "country"), "location_id")
    unpivoted = facts.unpivot(["country", *MONTH], list(PARTICLES), "measure", "value")
    return exact_quantiles(
        unpivoted, ["country", *MONTH, "measure"], "value", probabilities
    )


def indoor_outdoor_ratio(star: StarSchema) -> DataFrame:
    """Compute the ratio of each indoor sensor's mean p_1 to its city's outdoor mean over the same hours."""
    cities = get_location_addresses(star, "city")
    outdoor_levels = (
        outdoor_p_1(star)
        .groupBy("location_id", "time_id")
        .agg(avg("p_1").alias("p_1"))
        .join(cities, "location_id")
        .groupBy(*CITY, "time_id")
        .agg(avg("p_1").alias("outdoor"))
    )
    indoor_facts = star.concentration.filter(col("p_1").isNotNull()).join(
        star.sensors.filter("is_indoor").select("sensor_id"), "sensor_id", "left_semi"
    )
    return (
        join_skewed_aggregate(
            indoor_facts.join(cities, "location_id"), outdoor_levels, [*CITY, "time_id"]
        )
        .groupBy("sensor_id", "location_id")
        .agg(
            count("*").alias("hour_count"),
            avg("p_1").alias("indoor_mean"),
            avg("outdoor").alias("outdoor_mean"),
        )
        .withColumn("ratio", try_divide("indoor_mean", "outdoor_mean"))
    )
