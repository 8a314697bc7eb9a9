"""Sensor network reports: uptime, activity, location history and station lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_remove,
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    row_number,
    size,
)

from sensorlake.analytics.common import join_time_dimension
from sensorlake.functions import bits
from sensorlake.functions.clock import hour_start
from sensorlake.model import FACT_KEY, FACTS
from sensorlake.operators.cleaning import READING_KEYS
from sensorlake.operators.components import with_component
from sensorlake.operators.frames import join_skewed_aggregate, union_by_name
from sensorlake.operators.sequences import find_all_runs
from sensorlake.runtime import pin
from sensorlake.star import StarSchema


def reports(star: StarSchema) -> DataFrame:
    """Union the key and `day` columns of both fact tables."""
    return union_by_name(star[spec].select(*FACT_KEY, "day") for spec in FACTS)


def sensor_days(star: StarSchema) -> DataFrame:
    """Return the distinct (day, sensor_id) pairs with at least one fact."""
    return (
        join_time_dimension(reports(star), star).select("day", "sensor_id").distinct()
    )


def sensor_uptime(star: StarSchema) -> DataFrame:
    """Compute each sensor's uptime and outages between its first and last hour. Only loaded hours are expected."""
    indexed = reports(star).join(_index_loaded_hours(star), "time_id")
    bitmaps = indexed.groupBy("sensor_id", bits.block("hour_no")).agg(
        bits.collect("hour_no").alias("hours"),
        F.min("time_id").alias("first"),
        F.max("time_id").alias("last"),
    )
    previous_hour = lag(bits.highest("hours")).over(
        Window.partitionBy("sensor_id").orderBy("block")
    )
    leading_gap = coalesce(bits.lowest("hours") - previous_hour - 1, lit(0))
    outages = array_remove(
        array_append(bits.gap_lengths("hours").cast("array<bigint>"), leading_gap), 0
    )
    reported = F.sum(bit_count("hours"))
    expected = F.max(bits.highest("hours")) - F.min(bits.lowest("hours")) + 1
    totals = (
        bitmaps.withColumn("outages", outages)
        .groupBy("sensor_id")
        .agg(
            hour_start(F.min("first")).alias("first_ts"),
            hour_start(F.max("last")).alias("last_ts"),
            reported.alias("reported_hours"),
            expected.alias("expected_hours"),
            (reported / expected).alias("uptime"),
            F.sum(size("outages")).alias("outage_count"),
            F.max(array_max("outages")).alias("longest_outage"),
        )
    )
    count_columns = [
        "reported_hours",
        "expected_hours",
        "outage_count",
        "longest_outage",
    ]
    return (
        star.sensors.select("sensor_id")
        .join(totals, "sensor_id", "left")
        .fillna(0, count_columns)
    )


def network_activity(star: StarSchema) -> DataFrame:
    """Count active, new and last-seen sensors per day and sensor type, with a running total of sensors seen."""
    by_sensor = Window.partitionBy("sensor_id")
    days = sensor_days(star).withColumns(
        {"first": F.min("day").over(by_sensor), "last": F.max("day").over(by_sensor)}
    )
    counts = (
        days.join(star.sensors, "sensor_id")
        .groupBy("day", "sensor_type")
        .agg(
            count("*").alias("active_sensors"),
            count_if(col("day") == col("first")).alias("new_sensors"),
            count_if(col("day") == col("last")).alias("last_seen_sensors"),
        )
    )
    cumulative_window = Window.partitionBy("sensor_type").orderBy("day")
    return counts.withColumn(
        "sensors_so_far", F.sum("new_sensors").over(cumulative_window)
    )


def sensor_location_history(raw: DataFrame) -> DataFrame:
    """Build each sensor's location history as contiguous, non-overlapping validity intervals (SCD type 2)."""
    positions = (
        raw.dropna(subset=READING_KEYS)
        .groupBy("sensor_id", "ts")
        .agg(F.min("location_id").alias("location_id"))
    )
    return find_all_runs(positions, ["sensor_id"], "location_id").select(
        "sensor_id",
        col("run_no").cast("int").alias("stay_no"),
        "location_id",
        col("first_ts").alias("valid_from"),
        col("next_ts").alias("valid_to"),
        col("length").alias("instants"),
    )


def station_lineage(star: StarSchema) -> DataFrame:
    """Group locations into connected components linked by shared sensors, each identified by its lowest location_id."""
    sensor_locations = pin(reports(star).select("location_id", "sensor_id").distinct())
    # Link each of a sensor's locations to its lowest location_id to connect them without enumerating all pairs.
    min_locations = sensor_locations.groupBy("sensor_id").agg(
        F.min("location_id").alias("home")
    )
    edges = join_skewed_aggregate(
        sensor_locations, min_locations, ["sensor_id"]
    ).select("location_id", "home")
    locations = edges.groupBy("location_id").agg(
        count_if(col("location_id") == col("home")).alias("sensors")
    )
    members = with_component(locations, "location_id", edges, "lineage_id")
    totals = members.groupBy("lineage_id").agg(
        count("*").alias("location_count"), F.sum("sensors").alias("sensor_count")
    )
    return join_skewed_aggregate(members, totals, ["lineage_id"]).select(
        "location_id", *totals.columns
    )


def _index_loaded_hours(star: StarSchema) -> DataFrame:
    """Number the loaded hours in order. With at most 8,784 rows a year, a single partition and a broadcast are safe."""
    hour_no = row_number().over(Window.orderBy("time_id")).cast("bigint")
    return broadcast(star.hours.select("time_id", hour_no.alias("hour_no")))
