"""General DataFrame helpers for schema alignment, deduplication and joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    inline,
    lit,
    struct,
    xxhash64,
)

from sensorlake.runtime import broadcast_if_small, pin


def create_empty_df(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated from the plan."""
    return conform_to_schema(spark.range(1).select(), schema).limit(0)


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast exactly the columns in `schema`, in order, filling missing columns with null."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{name}`' if name in existing_cols else 'NULL'} AS {dtype}) AS `{name}`"
            for name, dtype in schema.items()
        )
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    After a plain projection, Catalyst inlines an expression into every filter that references it. A generator acts as
    an optimization barrier, and this one still supports whole-stage code generation.
    """
    computed = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(computed)))


def top_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str | Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`.

    Spark applies the limit before the shuffle as well, so a hot key shuffles only `limit` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to `order_by`."""
    return top_per_key(df, key_cols, order_by, 1, "_rank").drop("_rank")


def get_split_points(values: DataFrame, step: int) -> list:
    """Return every `step`-th value of a single-column DataFrame in sorted order, excluding the final row."""
    total = values.count()
    value_col = values.columns[0]
    if total <= step:
        return []
    # These ids are consecutive within each range partition of the sort.
    position_exprs = (
        "spark_partition_id() AS part",
        "monotonically_increasing_id() AS id",
    )
    indexed = pin(values.orderBy(value_col).selectExpr(value_col, *position_exprs))
    partition_stats = indexed.groupBy("part").agg(
        count("*").alias("size"), F.max("id").alias("last_id")
    )
    offsets = partition_stats.selectExpr(
        "part", "sum(size) OVER (ORDER BY part) - last_id AS shift"
    )
    split_points = indexed.join(broadcast(offsets), "part").filter(
        f"(id + shift) % {step} = 0 AND id + shift < {total}"
    )
    return sorted(row[value_col] for row in split_points.collect())


def join_skewed_aggregate(
    df: DataFrame, agg_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` with an aggregate grouped by the join keys, allowing a hot key to be split across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both sides read directly from a shuffle, which an
    aggregate already partitioned by the join keys does not. The smaller side, `agg_df`, is therefore repartitioned first.
    """
    return df.join(agg_df.repartition(xxhash64(*join_keys)), list(join_keys), how)


def filter_new_keys(
    agg_df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in `existing_df`. Intended for input already aggregated to a few rows per key.

    Uses a left join because Catalyst would push an anti join below the aggregation, where the data is still skewed.
    """
    flagged = agg_df.join(
        existing_df.select(*key_cols, lit(True).alias("_known")), list(key_cols), "left"
    )
    return flagged.filter(col("_known").isNull()).drop("_known")


def find_superseded_ranks(df: DataFrame, key_col: str, rank_col: str) -> DataFrame:
    """Return the (key, rank) pairs whose key also appears with a lower rank."""
    duplicate_keys = (
        df.groupBy(key_col)
        .agg(F.min(rank_col).alias("_best"), count("*").alias("_rows"))
        .filter("_rows > 1")
    )
    return (
        join_skewed_aggregate(df.select(key_col, rank_col), duplicate_keys, [key_col])
        .filter(col(rank_col) > col("_best"))
        .select(key_col, rank_col)
    )


def anti_join_large_rows(df: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti join a DataFrame with large rows, such as whole files. The excluded keys are counted first and, if there
    are few enough, broadcast to avoid shuffling the large rows."""
    excluded_keys = pin(excluded_keys)
    key_count = excluded_keys.count()
    if key_count == 0:
        return df
    return df.join(
        broadcast_if_small(excluded_keys, key_count), excluded_keys.columns, "left_anti"
    ).select(*df.columns)
