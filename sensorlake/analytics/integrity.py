"""Validate the star schema's primary and foreign keys, which Parquet does not enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from sensorlake.model import DIMENSIONS, FACTS, TABLES, TableSpec
from sensorlake.operators.facts import with_orphan_reason
from sensorlake.operators.frames import union_by_name
from sensorlake.runtime import materialize
from sensorlake.star import StarSchema


class IntegrityError(RuntimeError):
    """Raised when the warehouse contains a duplicate key or a fact that references a missing dimension row."""


def key_report(star: StarSchema) -> DataFrame:
    """Report each table's row_count, repeated_rows (duplicates beyond the first row per key) and orphan_rows."""
    dimension_keys = {
        spec: materialize(star[spec].select(*spec.key).distinct())
        for spec in DIMENSIONS
    }

    def check_table(spec: TableSpec) -> DataFrame:
        keys = star[spec].groupBy(*spec.key).agg(count("*").alias("rows"))
        keys = (
            with_orphan_reason(keys, dimension_keys)
            if spec in FACTS
            else keys.withColumn("reason", lit(None))
        )
        return keys.agg(
            lit(spec.name).alias("table_name"),
            F.sum("rows").alias("row_count"),
            F.sum(col("rows") - 1).alias("repeated_rows"),
            F.sum(when(col("reason").isNotNull(), col("rows"))).alias("orphan_rows"),
        )

    return union_by_name(map(check_table, TABLES)).fillna(0)


def validate_keys(star: StarSchema) -> None:
    """Raise an `IntegrityError` unless all keys are unique and every fact has its dimension rows."""
    if (
        violations := key_report(star)
        .filter("repeated_rows > 0 OR orphan_rows > 0")
        .collect()
    ):
        messages = (
            f"{row.table_name}: {row.repeated_rows} repeated, {row.orphan_rows} orphan rows"
            for row in violations
        )
        raise IntegrityError("; ".join(messages))
