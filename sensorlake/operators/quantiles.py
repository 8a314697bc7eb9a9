"""Exact quantiles and medians for arbitrarily large groups.

Spark's `percentile` holds all values of a group in one task's memory. This module instead uses distributed histograms
to narrow the value range around each target rank until the remaining values are few enough to sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    log2,
    row_number,
    signum,
    try_divide,
    when,
)

from sensorlake.runtime import broadcast_if_small, pin

# Maximum number of rows per group to sort in a single task.
SORT_LIMIT = 200_000
_BUCKETS_PER_DOUBLING = 64
_BUCKETS_PER_PASS = 4096


def exact_quantiles(
    rows: DataFrame,
    key: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """Return `value_count` and one column per quantile q for each group, linearly interpolated at position q * (n - 1)
    of the sorted values. Keys must be non-null, and values must be finite and deterministic across passes.

    Takes two passes over the data, plus one for each factor of 4096 by which a bucket exceeds `sort_limit`.
    """
    values = rows.select(*key, col(value_col).alias("value")).dropna(subset="value")
    value = col("value")
    max_rank = col("value_count") - 1
    positions = {name: max_rank * q for name, q in quantiles.items()}

    log_bucket = floor(signum(value) * log2(1 + F.abs(value)) * _BUCKETS_PER_DOUBLING)
    ranks = array_distinct(
        array(
            *(round_fn(pos) for pos in positions.values() for round_fn in (floor, ceil))
        )
    )
    histogram = _build_histogram(values, key, log_bucket)
    histogram_with_totals = histogram.withColumn(
        "value_count", F.sum("size").over(Window.partitionBy(*key))
    )
    brackets = pin(
        histogram_with_totals.withColumn("rank", explode(ranks)).filter(
            _bucket_contains_rank()
        )
    )

    linear_bucket = floor(
        try_divide(value - col("low"), col("high") - col("low")) * _BUCKETS_PER_PASS
    )
    is_oversized = (col("size") > sort_limit) & (col("low") < col("high"))
    while True:
        bracket_count, oversized_count = brackets.agg(
            count("*"), count_if(is_oversized)
        ).first()
        brackets = broadcast_if_small(brackets, bracket_count)
        if not oversized_count:
            break
        brackets = pin(_narrow_brackets(values, brackets, key, linear_bucket))

    def quantile(pos: Column) -> Column:
        lower, upper = (
            F.max(when(col("rank") == round_fn(pos), col("low")))
            for round_fn in (floor, ceil)
        )
        return lower + (upper - lower) * (pos - floor(pos))

    rank_values = _narrow_brackets(values, brackets, key, value)
    return rank_values.groupBy(*key, "value_count").agg(
        *(quantile(pos).alias(name) for name, pos in positions.items())
    )


class GroupMedian:
    """Adds the exact group median to each row. Create one instance per grouping and reuse it.

    Most groups are small and are sorted in a window. Skewed groups larger than `sort_limit` use `exact_quantiles`.
    """

    def __init__(
        self, rows: DataFrame, key: Sequence[str], sort_limit: int = SORT_LIMIT
    ):
        self._key = list(key)
        self._sort_limit = sort_limit
        self._crowded = pin(
            rows.groupBy(*key).count().filter(col("count") > sort_limit).drop("count")
        )
        self._crowded_count = self._crowded.count()

    def add(self, rows: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add `group_size` and the group median of `value` as `output_col`. `value` must be non-null."""
        df = rows.withColumn("_value", value).drop(output_col, "group_size")
        if not self._crowded_count:
            return self._by_sorting(df, output_col).drop("_value")
        df = pin(df)
        skewed_keys = broadcast_if_small(self._crowded, self._crowded_count)
        skewed_groups = df.join(skewed_keys, self._key, "left_semi")
        medians = exact_quantiles(
            skewed_groups, self._key, "_value", {output_col: 0.5}, self._sort_limit
        )
        medians = broadcast_if_small(
            medians.withColumnRenamed("value_count", "group_size"), self._crowded_count
        )
        small_groups = self._by_sorting(
            df.join(skewed_keys, self._key, "left_anti"), output_col
        )
        return small_groups.unionByName(skewed_groups.join(medians, self._key)).drop(
            "_value"
        )

    def _by_sorting(self, rows: DataFrame, output_col: str) -> DataFrame:
        window = Window.partitionBy(*self._key).orderBy("_value")
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = rows.withColumns(
            {
                "_place": row_number().over(window),
                "group_size": count("*").over(full_window),
            }
        )
        is_middle = (2 * col("_place") - col("group_size")).between(0, 2)
        return ranked.withColumn(
            output_col, avg(when(is_middle, col("_value"))).over(full_window)
        ).drop("_place")


def _build_histogram(
    values: DataFrame, key: Sequence[str], bucket: Column
) -> DataFrame:
    """Return each bucket's `size`, `low` and `high` values, and the group's row count in lower buckets (`below`)."""
    buckets = values.groupBy(*key, bucket.alias("bucket")).agg(
        count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    cumulative = (
        Window.partitionBy(*key)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return buckets.withColumn(
        "below", F.sum("size").over(cumulative) - col("size")
    ).drop("bucket")


def _narrow_brackets(
    values: DataFrame, brackets: DataFrame, key: Sequence[str], bucket: Column
) -> DataFrame:
    """Narrow each rank's bracket (value range) to the sub-bucket that contains the rank."""
    candidates = values.join(brackets.withColumnRenamed("below", "skipped"), list(key))
    candidates = candidates.filter(col("value").between(col("low"), col("high")))
    buckets = _build_histogram(
        candidates, [*key, "value_count", "rank", "skipped"], bucket
    )
    return (
        buckets.withColumn("below", col("below") + col("skipped"))
        .drop("skipped")
        .filter(_bucket_contains_rank())
    )


def _bucket_contains_rank() -> Column:
    return (col("below") <= col("rank")) & (col("rank") < col("below") + col("size"))
