"""Tukey's median polish of a sparse two-way table of any size.

The values are materialized twice, bucketed once per grouping. Each sweep then shuffles only the effects, routing them
to the blocks that need them, so the values are joined and aggregated within their partitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    when,
    xxhash64,
)

from sensorlake.operators.quantiles import SORT_LIMIT, exact_quantiles
from sensorlake.runtime import (
    broadcast_if_small,
    bucketed,
    materialize,
    pin,
    settings,
    run_concurrently,
)

# Allows a join on block and key to reuse data partitioned by block alone.
_COPARTITION_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True)
class Grouping:
    """A grouping `key` and a `block` expression, constant per group, that co-locates groups needing the same effects."""

    key: Sequence[str]
    block: Column


def median_polish(
    values: DataFrame,
    first: Grouping,
    second: Grouping,
    num_sweeps: int,
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """Return the `effect` and `value_count` of each group of `second`. Rows must have both keys and a finite `y`.

    Effects start at 0. Each sweep sets the effects of `first` to the exact median of the residuals after subtracting
    the effects of `second`, then updates `second` in the same way.
    """
    contexts = (
        _materialize_grouping(values, first, second.key, sort_limit),
        _materialize_grouping(values, second, first.key, sort_limit),
    )
    with settings(
        values.sparkSession, _COPARTITION_JOIN_SETTINGS
    ), ExitStack() as stack:
        by_first, by_second = run_concurrently(
            values.sparkSession,
            *(partial(stack.enter_context, context) for context in contexts),
        )
        effects = values.groupBy(*second.key).agg(
            count("*").alias("value_count"), lit(0.0).alias("effect")
        )
        for _ in range(num_sweeps):
            effects = by_second.medians(by_first.medians(effects))
        return materialize(effects)


@dataclass(frozen=True)
class _PartitionedValues:
    """Values bucketed by one grouping's blocks, with `routes` mapping the other grouping's effects to those blocks."""

    values: DataFrame
    routes: DataFrame
    key: Sequence[str]
    other_key: Sequence[str]
    has_crowds: bool
    sort_limit: int

    def medians(self, effects: DataFrame) -> DataFrame:
        routed_effects = self.routes.join(
            effects.select(*self.other_key, "effect"), list(self.other_key)
        )
        residuals = self.values.join(
            routed_effects.hint("merge"), ["block", *self.other_key]
        ).withColumn("y", expr("y - effect"))
        small_groups = residuals.filter("NOT is_crowded").groupBy("block", *self.key)
        # Avoid Spark's `median`: its per-group overhead is high, and there are many small groups.
        small_group_medians = small_groups.agg(
            sort_array(collect_list("y")).alias("ys")
        ).selectExpr(
            *self.key,
            "bigint(size(ys)) AS value_count",
            "(ys[(size(ys) - 1) DIV 2] + ys[size(ys) DIV 2]) / 2 AS effect",
        )
        if not self.has_crowds:
            return small_group_medians
        large_group_medians = exact_quantiles(
            residuals.filter("is_crowded"),
            self.key,
            "y",
            {"effect": 0.5},
            self.sort_limit,
        )
        return pin(small_group_medians.unionByName(large_group_medians))


@contextmanager
def _materialize_grouping(
    values: DataFrame, grouping: Grouping, other_key: Sequence[str], sort_limit: int
) -> Iterator[_PartitionedValues]:
    """Bucket values by block. Groups too large for one task are split by `other_key` and use histogram-based medians."""
    key = list(grouping.key)
    large_groups = pin(values.groupBy(*key).count().filter(col("count") > sort_limit))
    large_group_count = large_groups.count()
    is_large_group = col("count").isNotNull()
    block = when(is_large_group, xxhash64(*other_key)).otherwise(
        xxhash64(grouping.block)
    )
    flagged = values.join(
        broadcast_if_small(large_groups, large_group_count), key, "left"
    )
    block_values = flagged.select(
        *key, *other_key, "y", is_large_group.alias("is_crowded"), block.alias("block")
    )
    with bucketed(block_values, "block", other_key) as bucketed_values:
        routes = materialize(bucketed_values.select("block", *other_key).distinct())
        yield _PartitionedValues(
            bucketed_values, routes, key, other_key, large_group_count > 0, sort_limit
        )
