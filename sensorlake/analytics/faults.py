"""Detect faults that range checks miss: stuck values, spikes, and sensors that deviate from nearby sensors."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    exp,
    floor,
    lit,
    log1p,
    pmod,
    sort_array,
    sqrt,
    stack,
    struct,
    transform,
    xxhash64,
)

from sensorlake.analytics.common import get_location_city_ids, outdoor_p_1
from sensorlake.model import FACT_KEY, MEASURE_NAMES
from sensorlake.operators.cleaning import (
    clean_readings,
    clean_readings_for_measures,
    deduplicate_readings,
)
from sensorlake.operators.frames import (
    join_skewed_aggregate,
    union_by_name,
    with_columns_evaluated_once,
)
from sensorlake.operators.polish import Grouping, median_polish
from sensorlake.operators.quantiles import SORT_LIMIT, GroupMedian
from sensorlake.operators.sequences import (
    find_long_runs,
    with_time_slice,
    with_centred_window_values,
)
from sensorlake.runtime import (
    ROWS_PER_TASK,
    broadcast_if_small,
    materialize,
    task_count_for,
)
from sensorlake.star import StarSchema

_CITY_HOUR = ("city_id", "time_id")
_SENSORS_PER_BLOCK = 64
_SENSOR_SLICE = ("sensor_id", "slice")
# A sensor's time slice is skewed if its readings alone could fill a task once unpivoted to one row per measure.
_SKEW_ROW_THRESHOLD = ROWS_PER_TASK // len(MEASURE_NAMES)


def stuck_runs(
    raw: DataFrame,
    min_readings: int,
    min_duration: timedelta,
    crowd: int = _SKEW_ROW_THRESHOLD,
) -> DataFrame:
    """Find runs of one repeated clean value per sensor and measure that reach both `min_readings` and `min_duration`.

    Deduplication and run detection share a single shuffle by sensor and time slice. That shuffle would send a skewed
    slice (more than `crowd` readings) to one task, duplicates included. Slices are therefore counted first, and sensors
    with a skewed slice use a separate shuffle per step, which allows map-side deduplication.
    """
    sliced = with_time_slice(raw)
    is_skewed = col("count") > crowd
    slice_sizes = materialize(sliced.groupBy(*_SENSOR_SLICE).count())
    row_count, skewed_slice_count = slice_sizes.agg(
        F.sum("count"), count_if(is_skewed)
    ).first()
    parts = []
    if skewed_slice_count:
        skewed_sensors = broadcast_if_small(
            slice_sizes.filter(is_skewed).select("sensor_id"), skewed_slice_count
        )
        parts.append(
            clean_readings(sliced.join(skewed_sensors, "sensor_id", "left_semi"))
        )
        sliced = sliced.join(skewed_sensors, "sensor_id", "left_anti")
    num_partitions = task_count_for(
        raw.sparkSession, (row_count or 0) * len(MEASURE_NAMES)
    )
    parts.append(clean_readings(sliced).repartition(num_partitions, *_SENSOR_SLICE))
    return union_by_name(
        _runs_per_measure(part, min_readings, min_duration) for part in parts
    )


def _runs_per_measure(
    cleaned: DataFrame, min_readings: int, min_duration: timedelta
) -> DataFrame:
    readings = deduplicate_readings(cleaned, MEASURE_NAMES, within=["slice"])
    # Use the `stack` generator because Spark keeps track of the partitioning through it, but not through `unpivot`.
    per_measure = stack(
        lit(len(MEASURE_NAMES)),
        *(arg for name in MEASURE_NAMES for arg in (lit(name), name)),
    )
    unpivoted = readings.select(
        *_SENSOR_SLICE, "ts", per_measure.alias("measure", "value")
    ).dropna(subset="value")
    return find_long_runs(
        unpivoted, ["sensor_id", "measure"], "value", min_readings, min_duration
    ).select(
        "sensor_id",
        "measure",
        col("first_ts").alias("start_ts"),
        col("last_ts").alias("end_ts"),
        col("length").alias("reading_count"),
        col("value").alias("stuck_value"),
    )


def spikes(
    raw: DataFrame, half_window: int, min_deviation: float, mad_multiplier: float
) -> DataFrame:
    """Detect spikes in clean p_1 readings with a Hampel filter over `half_window` readings on either side.

    A spike deviates from the window median by more than `min_deviation`, and by more than `mad_multiplier` times the
    window's median absolute deviation (MAD).
    """
    readings = deduplicate_readings(clean_readings_for_measures(raw, "p_1"), ["p_1"])
    windowed = with_centred_window_values(readings, ["sensor_id"], "p_1", half_window)
    median = col("local_median")
    deviation = F.abs(col("p_1") - median)
    candidates = with_columns_evaluated_once(
        windowed, {"local_median": sort_array("surroundings")[half_window]}
    ).filter(deviation > min_deviation)
    mad = sort_array(transform("surroundings", lambda value: F.abs(value - median)))[
        half_window
    ]
    with_mad = candidates.select(
        "sensor_id", "ts", "p_1", "local_median", mad.alias("local_spread")
    )
    return with_mad.filter(deviation > mad_multiplier * col("local_spread"))


def colocated_agreement(star: StarSchema, sort_limit: int = SORT_LIMIT) -> DataFrame:
    """Compute each sensor's bias and RMS deviation from its location's median p_1, in hours with 2 or more sensors."""
    facts = star.concentration.filter(col("p_1").isNotNull()).select(*FACT_KEY, "p_1")
    with_median = GroupMedian(facts, ["location_id", "time_id"], sort_limit).add(
        facts, col("p_1"), "consensus"
    )
    deviation = col("p_1") - col("consensus")
    return (
        with_median.filter("group_size >= 2")
        .groupBy("location_id", "sensor_id")
        .agg(
            count("*").alias("hour_count"),
            avg(deviation).alias("bias"),
            sqrt(avg(deviation * deviation)).alias("rms_deviation"),
        )
    )


def sensor_gains(
    star: StarSchema, iterations: int, min_group_size: int, sort_limit: int = SORT_LIMIT
) -> DataFrame:
    """Estimate each outdoor sensor's multiplicative gain relative to its city using Tukey's median polish.

    log(1 + p_1) is modelled as a city-hour effect plus a sensor effect. Each iteration sets the city-hour effects to
    the median residual after subtracting the sensor effects, then updates the sensor effects in the same way.
    """
    city_facts = outdoor_p_1(star).join(
        materialize(get_location_city_ids(star)), "location_id"
    )
    log_values = city_facts.select(*_CITY_HOUR, "sensor_id", log1p("p_1").alias("y"))
    small_groups = (
        log_values.groupBy(*_CITY_HOUR).count().filter(col("count") < min_group_size)
    )
    sensor_cities = materialize(
        log_values.groupBy("sensor_id").agg(F.min("city_id").alias("home"))
    )
    block_counts = sensor_cities.groupBy("home").agg(
        ceil(count("*") / _SENSORS_PER_BLOCK).alias("teams")
    )
    eligible = join_skewed_aggregate(
        log_values, small_groups, _CITY_HOUR, "left_anti"
    ).join(join_skewed_aggregate(sensor_cities, block_counts, ["home"]), "sensor_id")
    # Block by shared effects: a city-day's hours need the same sensor effects, a city's sensors the same hour effects.
    hour_grouping = Grouping(_CITY_HOUR, struct("city_id", floor(col("time_id") / 24)))
    sensor_grouping = Grouping(
        ["sensor_id"], struct("home", pmod(xxhash64("sensor_id"), "teams"))
    )
    sensor_effects = median_polish(
        materialize(eligible), hour_grouping, sensor_grouping, iterations, sort_limit
    )
    return sensor_effects.select(
        "sensor_id", col("value_count").alias("row_count"), exp("effect").alias("gain")
    )
