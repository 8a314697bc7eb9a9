"""Low-cost summary statistics: distinct count sketches, approximate quantiles and heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
)

from sensorlake.analytics.common import get_location_addresses, join_time_dimension
from sensorlake.functions.parsing import is_finite, parse_decimal
from sensorlake.model import MEASURES
from sensorlake.operators.frames import with_columns_evaluated_once
from sensorlake.sources.table import Table
from sensorlake.star import StarSchema

# 2 ** 14 registers: about 8 KB per sketch and a standard error of 0.8 percent.
_SKETCH_BITS = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def location_sketch_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores the output of `daily_location_sketches`."""
    return Table(
        spark, path, {"country": "string", "day": "date", "locations": "binary"}
    )


def daily_location_sketches(star: StarSchema) -> DataFrame:
    """Build a HyperLogLog sketch of the `locations` with particle facts, per known country and day."""
    location_days_df = (
        join_time_dimension(star.concentration, star)
        .select("location_id", "day")
        .distinct()
    )
    return (
        location_days_df.join(get_location_addresses(star, "country"), "location_id")
        .groupBy("country", "day")
        .agg(hll_sketch_agg("location_id", _SKETCH_BITS).alias("locations"))
    )


def active_locations(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct locations per country by day, month and year by merging the daily sketches."""
    period_starts = {
        "day": col("day"),
        "month": trunc("day", "month"),
        "year": trunc("day", "year"),
    }
    periods_df = sketches_df.withColumns(period_starts).unpivot(
        ["country", "locations"], list(period_starts), "grain", "period_start"
    )
    estimate = hll_sketch_estimate(hll_union_agg("locations"))
    return periods_df.groupBy("country", "grain", "period_start").agg(
        estimate.alias("approx_locations")
    )


def measure_quantiles(raw_df: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute approximate percentiles per sensor type and measure over all finite values, even implausible ones."""
    measures_df = raw_df.select(
        "sensor_type",
        *(col(measure.raw_name).alias(measure.name) for measure in MEASURES),
    )
    unpivoted_df = measures_df.unpivot("sensor_type", None, "measure", "text").dropna(
        subset="text"
    )
    values_df = with_columns_evaluated_once(
        unpivoted_df, {"value": parse_decimal(col("text"))}
    ).filter(is_finite(col("value")))
    quantiles = percentile_approx(
        "value", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    summary_df = values_df.groupBy("sensor_type", "measure").agg(
        count("*").alias("value_count"), quantiles.alias("values")
    )
    exploded_quantiles = explode(
        map_from_arrays(lit(list(percentiles)), "values")
    ).alias("pct", "approx_value")
    return summary_df.select("*", exploded_quantiles).select(
        "sensor_type", "measure", "pct", "value_count", "approx_value"
    )


def busiest_locations(raw_df: DataFrame, min_share: float) -> DataFrame:
    """Return the locations with at least `min_share` of all readings, with their row counts and the total.

    Exact counts are cheap here: only one column is scanned, and each task shuffles one partial count per location.
    """
    counts_df = (
        raw_df.filter(col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(count("*").alias("approx_rows"))
    )
    with_total_df = counts_df.withColumn(
        "total_rows", counts_df.agg(F.sum("approx_rows")).scalar()
    )
    return with_total_df.filter(col("approx_rows") >= min_share * col("total_rows"))
