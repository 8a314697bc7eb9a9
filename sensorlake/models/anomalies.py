"""Unsupervised sensor fault detection against network-wide baselines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    greatest,
    inline,
    isnull,
    lag,
    lit,
    log,
    log1p,
    struct,
    try_divide,
    when,
)

from sensorlake.analytics.common import (
    PARTICLES,
    REGION,
    SERIES,
    partial_means,
    regions,
)
from sensorlake.model import FACTS, TableSpec
from sensorlake.operators.frames import (
    first_per_key,
    join_skewed_aggregate,
    union_by_name,
)
from sensorlake.operators.quantiles import GroupMedian, exact_quantiles
from sensorlake.runtime import pin
from sensorlake.star import StarSchema

FAULT_TYPES = ("bias", "drift", "noise", "stuck")

_REGION_DEGREES = 2
# Region width multipliers, tried in order until a sensor has enough peers. The last covers the globe.
_REGION_WIDTHS = (1, 4, 16, 256)
_MIN_PEERS = 3
_MIN_HOURS = 6
_MIN_JUMP = 1e-3
_QUARTILES = {"lower": 0.25, "typical": 0.5, "upper": 0.75}
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Minimum spread for the noise and stuck metrics, and for each measure's offsets (in °C, percent, Pa and log
# units). Without these floors, negligible differences would be flagged when sensors agree closely.
_MIN_SPREAD = 0.05
_MIN_OFFSET_SPREAD = {
    "temperature": 0.5,
    "humidity": 2.0,
    "pressure": 100.0,
    "p_1": 0.1,
    "p_2": 0.1,
}


def fault_scores(star: StarSchema, threshold: float) -> DataFrame:
    """Return one row per sensor and day with a robust z-score for each fault type.

    - bias: the sensor's offset from the median of its region, which is widened until it has enough peers.
    - drift: the change in that offset relative to the sensor's earlier days.
    - noise: large hour-to-hour changes in value.
    - stuck: values that stay constant from hour to hour.

    The baseline is the median and spread of all sensor-days per measure, indoor/outdoor placement and region width.
    `fault_score` is the highest score, `main_fault` and `worst_measure` identify its source, and `is_suspect` is
    true if it exceeds `threshold`. A score is null when there are too few hours or peers to compute it.
    """
    group_keys = ["measure", "is_indoor", "symptom", "width"]
    is_offset = col("symptom").isin("bias", "drift")
    id_cols = ["sensor_id", "day", "measure", "is_indoor", "width"]
    metrics = pin(_compute_fault_metrics(star)).unpivot(
        id_cols, list(FAULT_TYPES), "symptom", "size"
    )
    metrics = metrics.withColumn("width", when(is_offset, col("width")).otherwise(0))
    baselines = exact_quantiles(metrics, group_keys, "size", _QUARTILES)
    floors = (
        when(is_offset & (col("measure") == name), floor)
        for name, floor in _MIN_OFFSET_SPREAD.items()
    )
    spread = greatest(
        (col("upper") - col("lower")) / _NORMAL_IQR, lit(_MIN_SPREAD), *floors
    )
    z_score = (col("size") - col("typical")) / spread
    score = when(is_offset, F.abs(z_score)).when(z_score < 0, 0.0).otherwise(z_score)
    # Safe to broadcast: one row per measure, placement, fault type and width, so at most 100 rows.
    scored = metrics.join(broadcast(baselines), group_keys, "left").withColumn(
        "score", score
    )

    top_fault = F.max(
        when(col("score").isNotNull(), struct("score", "symptom", "measure"))
    )
    return scored.groupBy("sensor_id", "day").agg(
        *(
            F.max(when(col("symptom") == name, col("score"))).alias(f"{name}_score")
            for name in FAULT_TYPES
        ),
        top_fault["score"].alias("fault_score"),
        top_fault["symptom"].alias("main_fault"),
        top_fault["measure"].alias("worst_measure"),
        coalesce(top_fault["score"] > threshold, lit(False)).alias("is_suspect"),
    )


def _compute_fault_metrics(star: StarSchema) -> DataFrame:
    """Compute daily fault metrics. Offsets use the regional hourly mean, which is cheap, and are then centred on the
    region's median daily offset so that a faulty sensor skewing the mean does not penalize its neighbours.
    """
    daily_metrics = pin(
        union_by_name(_compute_daily_metrics(star, spec) for spec in FACTS)
    )
    exploded = daily_metrics.select("*", inline("offsets")).drop("offsets")
    exploded = exploded.withColumns(dict(zip(REGION, _coarse_grid_cell(col("width")))))
    valid = exploded.filter(col("offset").isNotNull())
    median = GroupMedian(valid, ["width", *REGION, "day", "measure", "is_indoor"])
    centred = union_by_name(
        [
            median.add(valid, col("offset"), "consensus"),
            exploded.filter(col("offset").isNull()),
        ]
    )
    bias = when(col("group_size") >= _MIN_PEERS, col("offset") - col("consensus"))
    series_window = Window.partitionBy(*SERIES, "measure", "width").orderBy("day")
    drift = col("bias") - avg("bias").over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    metrics = (
        centred.withColumn("bias", bias).repartition(*SERIES).withColumn("drift", drift)
    )
    return first_per_key(
        metrics, [*SERIES, "measure", "day"], [isnull("bias"), "width"]
    )


def _coarse_grid_cell(width: Column) -> list[Column]:
    """Return cell indices on a coarser grid. The origin is in the south-west, so the coarsest grid has one cell."""
    return [F.floor((col(name) + 180 // _REGION_DEGREES) / width) for name in REGION]


def _regional_means(facts: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Average each measure per region, hour and placement at every width. The grid size bounds the rows per hour."""
    cells = (
        facts.groupBy(*REGION, "time_id", "is_indoor")
        .agg(*partial_means(measures))
        .repartition("time_id")
    )
    windows = [
        Window.partitionBy("time_id", "is_indoor", *_coarse_grid_cell(lit(width)))
        for width in _REGION_WIDTHS
    ]

    def compute_means(name: str) -> Column:
        total = F.sum(f"sum_{name}")
        count = F.sum(f"n_{name}")
        return array(
            *(try_divide(total.over(window), count.over(window)) for window in windows)
        )

    return cells.select(
        *REGION,
        "time_id",
        "is_indoor",
        *(compute_means(m).alias(f"means_{m}") for m in measures),
    )


def _compute_daily_metrics(star: StarSchema, spec: TableSpec) -> DataFrame:
    """Compute mean `offsets` at each region width, `noise` and the `stuck` fraction per series, day and measure.

    Particulate values are log-transformed because their errors are multiplicative.
    """
    join_keys = [*REGION, "time_id", "is_indoor"]
    facts = (
        star[spec]
        .withColumns(
            {name: log1p(name) for name in spec.attributes if name in PARTICLES}
        )
        .join(regions(star, _REGION_DEGREES), "location_id")
        .join(star.sensors.select("sensor_id", "is_indoor"), "sensor_id")
    )
    means = _regional_means(facts, spec.attributes)
    series_window = Window.partitionBy(*SERIES).orderBy("time_id")
    is_consecutive = lag("time_id").over(series_window) == col("time_id") - 1
    hourly = join_skewed_aggregate(facts, means, join_keys).withColumns(
        {
            f"previous_{name}": when(is_consecutive, lag(name).over(series_window))
            for name in spec.attributes
        }
    )

    def aggregate_metrics(name: str) -> Column:
        abs_diff = F.abs(col(name) - col(f"previous_{name}"))
        has_enough_diffs = F.count(abs_diff) >= _MIN_HOURS
        residuals = (
            avg(col(name) - col(f"means_{name}")[i]) for i in range(len(_REGION_WIDTHS))
        )
        offsets = (
            when(F.count(name) >= _MIN_HOURS, residual).alias("offset")
            for residual in residuals
        )
        metrics = struct(
            array(
                *map(
                    struct,
                    (lit(width).alias("width") for width in _REGION_WIDTHS),
                    offsets,
                )
            ).alias("offsets"),
            when(has_enough_diffs, log(avg(abs_diff) + _MIN_JUMP)).alias("noise"),
            when(has_enough_diffs, avg((abs_diff == 0).cast("double"))).alias("stuck"),
        )
        return metrics.alias(name)

    group_keys = [*SERIES, *REGION, "is_indoor", "day"]
    daily = hourly.groupBy(*group_keys).agg(*map(aggregate_metrics, spec.attributes))
    return daily.unpivot(group_keys, spec.attributes, "measure", "found").select(
        *group_keys, "measure", "found.*"
    )
