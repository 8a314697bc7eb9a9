"""Distributed prefix sums over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct

from sensorlake.runtime import materialize


def with_exclusive_prefix_sum(
    df: DataFrame, group_cols: Sequence[str], order_by: Column
) -> DataFrame:
    """Add `before`, the sum of `size` over the group's preceding rows, without moving a whole group to one task.

    Rows are range-partitioned evenly. Sums are computed within each partition and offset by earlier partitions' totals.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, order_by).withColumn(
            "range", spark_partition_id()
        )
    )

    def sum_preceding(partition_cols: Sequence[str], order_col: Column | str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("size").over(window) - col("size")

    partition_totals = partitioned.groupBy(*group_cols, "range").agg(
        F.sum("size").alias("size")
    )
    join_key = struct(*group_cols, "range").alias("cell")
    offsets = partition_totals.select(
        join_key, sum_preceding(group_cols, "range").alias("offset")
    )
    with_offsets = partitioned.select("*", join_key).join(offsets, "cell")
    return with_offsets.select(
        *df.columns, (col("offset") + sum_preceding(["cell"], order_by)).alias("before")
    )
