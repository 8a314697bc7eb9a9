"""Lead-lag analysis of pollution transport: lagged cross-correlation of particle levels between nearby cities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    expr,
    floor,
    get,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
)

from sensorlake.analytics.common import get_location_city_ids, outdoor_p_1
from sensorlake.functions.sphere import AXES, chord_m, distance_m, position
from sensorlake.operators.quantiles import exact_quantiles
from sensorlake.runtime import fixed_task_count, materialize
from sensorlake.star import StarSchema

_BLOCK_HOURS = 168
_PAIR = ("city_id", "other_city_id")


def city_lead_lag(
    star: StarSchema, radius_km: float, max_lag: int, min_hours: int
) -> DataFrame:
    """Cross-correlate the hourly median p_1 of nearby city pairs at each lag. At positive lags the first city leads.

    A city is identified by its lowest location_id. Series are shuffled as one array per week and only exploded into
    hours and lags inside the task that aggregates them. The correlation is null if either series is constant.
    """
    facts = outdoor_p_1(star).join(
        materialize(get_location_city_ids(star)), "location_id"
    )
    levels = materialize(
        exact_quantiles(facts, ["city_id", "time_id"], "p_1", {"level": 0.5})
    )
    cities = (
        levels.select("city_id")
        .distinct()
        .join(star.locations, expr("city_id = location_id"))
    )

    # Spark's size estimates ignore `explode`, so force sort-merge joins to avoid broadcasting underestimated inputs.
    left = _build_weekly_arrays(levels, 0)
    right = _build_weekly_arrays(levels, max_lag).toDF(
        "other_city_id", "week", "other_levels"
    )
    pair_weeks = _find_nearby_city_pairs(cities, radius_km * 1000).join(
        left.hint("merge"), "city_id"
    )
    # There are few rows but each is expensive to process, so the partition count must not depend on data size.
    pair_weeks = pair_weeks.repartition(
        fixed_task_count(levels.sparkSession), "other_city_id", "week"
    )
    lagged_pairs = (
        pair_weeks.join(right.hint("merge"), ["other_city_id", "week"])
        .select(
            "*", explode(lit(list(range(-max_lag, max_lag + 1)))).alias("lag_hours")
        )
        .select("*", posexplode("levels").alias("hour", "x"))
        .withColumn("y", get("other_levels", col("hour") + col("lag_hours") + max_lag))
        .dropna(subset=["x", "y"])
    )
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlation = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    return (
        lagged_pairs.groupBy(*_PAIR, "lag_hours", "city", "other_city")
        .agg(
            count("*").alias("hour_count"),
            when(has_variance, correlation).alias("correlation"),
        )
        .filter(col("hour_count") >= min_hours)
    )


def _build_weekly_arrays(levels: DataFrame, padding: int) -> DataFrame:
    """Return (city_id, week, levels) with a value or null per hour of the week, plus `padding` hours on each side."""
    first_week, last_week = (
        floor((col("time_id") + offset) / _BLOCK_HOURS)
        for offset in (-padding, padding)
    )
    by_hour = map_from_entries(collect_list(struct("time_id", "level"))).alias(
        "by_hour"
    )
    weeks = (
        levels.withColumn("week", explode(sequence(first_week, last_week)))
        .groupBy("city_id", "week")
        .agg(by_hour)
    )
    week_start = col("week") * _BLOCK_HOURS
    hours = sequence(week_start - padding, week_start + _BLOCK_HOURS - 1 + padding)
    series = transform(
        array("by_hour"),
        lambda level_map: transform(hours, lambda hour: level_map[hour]),
    )[0]
    return weeks.select("city_id", "week", series.alias("levels"))


def _find_nearby_city_pairs(cities: DataFrame, radius_m: float) -> DataFrame:
    """Find city pairs at most `radius_m` apart, using a spatial join on a 3D grid with cells sized to that radius."""
    cell_size = chord_m(radius_m) + 1
    xyz = position(col("latitude"), col("longitude"))
    point = struct("latitude", "longitude").alias("point")
    city_cells = cities.select(
        "city_id",
        "city",
        point,
        *(floor(xyz[axis] / cell_size).alias(axis) for axis in AXES),
    )
    neighbour_cells = city_cells.toDF(
        "other_city_id", "other_city", "other_point", *AXES
    )
    for axis in AXES:
        neighbour_cells = neighbour_cells.withColumn(
            axis, explode(sequence(col(axis) - 1, col(axis) + 1))
        )
    pair_coords = (
        col(endpoint)[name]
        for endpoint in ("point", "other_point")
        for name in ("latitude", "longitude")
    )
    candidates = city_cells.join(neighbour_cells.hint("merge"), list(AXES)).filter(
        "city_id < other_city_id"
    )
    return candidates.filter(distance_m(*pair_coords) <= radius_m).select(
        *_PAIR, "city", "other_city"
    )
