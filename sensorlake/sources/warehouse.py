"""Star schema storage. Parquet has no key constraints, so all inserts go through this module, which enforces them."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from sensorlake.functions.clock import timestamp_literal, utc_now
from sensorlake.model import FACTS, TABLES, TableSpec
from sensorlake.operators.facts import union_facts
from sensorlake.operators.frames import first_per_key, filter_new_keys
from sensorlake.sources.catalog import SqlTables
from sensorlake.sources.table import TIME_ID_DAY_PARTITION, Table
from sensorlake.star import StarSchema

log = logging.getLogger(__name__)

# Audit columns record when a row was loaded and last corrected and, for facts, its source file.
DIMENSION_AUDIT_COLUMNS = {
    "loaded_at": "timestamp_ntz",
    "corrected_at": "timestamp_ntz",
}
FACT_AUDIT_COLUMNS = {**DIMENSION_AUDIT_COLUMNS, "file_name": "string"}


class TablesExistError(RuntimeError):
    """Raised when creating the schema would drop existing tables and `replace` is not set."""


class Warehouse:
    """Three dimension tables and two fact tables. Facts are partitioned by UTC day and sorted by location."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.sql = SqlTables(spark, path)
        self.tables: dict[TableSpec, Table] = {}
        for spec in TABLES:
            audit_columns, partition = (
                (FACT_AUDIT_COLUMNS, TIME_ID_DAY_PARTITION)
                if spec in FACTS
                else (DIMENSION_AUDIT_COLUMNS, None)
            )
            columns = {**spec.columns, **audit_columns}
            refresh = partial(self.sql.refresh, spec)
            self.tables[spec] = Table(
                spark,
                f"{path}/{spec.name}",
                columns,
                partition,
                spec.key,
                on_change=refresh,
            )

    def existing_tables(self) -> dict[TableSpec, int]:
        """Return the row count of each existing table."""
        return {
            spec: table.read().count()
            for spec, table in self.tables.items()
            if table.exists
        }

    def create(self, replace: bool = False, database: str | None = "default") -> None:
        """Create the five empty tables and register them in the Spark catalog, unless `database` is None.

        Fact tables are dropped first and created last, so they never exist without their dimensions.
        """
        existing_counts = self.existing_tables()
        if existing_counts and not replace:
            summary = ", ".join(
                f"{spec.name} ({row_count} rows)"
                for spec, row_count in existing_counts.items()
            )
            raise TablesExistError(
                f"These tables exist and are only dropped on request: {summary}."
            )
        if database:
            self.sql.require_free(database)
        for spec in reversed(existing_counts):
            log.info("Dropping %s with its %d rows", spec.name, existing_counts[spec])
            self.tables[spec].clear()
        for table in self.tables.values():
            table.folder.make()
        if database:
            self.sql.register(database)

    def star(self) -> StarSchema:
        """Return the star schema without audit columns."""
        return StarSchema(
            lambda spec: self.tables[spec].read().drop(*FACT_AUDIT_COLUMNS)
        )

    def read_since(self, spec: TableSpec, start: datetime) -> DataFrame:
        """Read a full table with its audit columns, adding `is_new` and `is_corrected` flags relative to `start`."""

        def is_at_or_after_start(audit_column: str) -> Column:
            return col(audit_column).isNotNull() & (
                col(audit_column) >= timestamp_literal(start)
            )

        flags = {
            "is_new": is_at_or_after_start("loaded_at"),
            "is_corrected": is_at_or_after_start("corrected_at"),
        }
        return self.tables[spec].read().withColumns(flags)

    def facts_added_since(self, start: datetime) -> DataFrame:
        """Return facts inserted since `start`, with their day and source file. Parquet statistics prune older files."""
        new_facts = {
            spec: self.tables[spec]
            .read()
            .filter(col("loaded_at") >= timestamp_literal(start))
            for spec in FACTS
        }
        return union_facts(new_facts, ["day", "file_name"])

    def insert_new(
        self,
        spec: TableSpec,
        df: DataFrame,
        order_by: Sequence[str | Column] | None = None,
        days: Collection[str] | None = None,
    ) -> None:
        """Insert rows whose key is not yet in the table. Existing rows are never updated, so this is idempotent.

        `order_by` deduplicates `df` by keeping the first row per key; without it, keys must already be unique. For a
        fact table, `days` must cover all input rows, because only those partitions are checked for existing keys.
        """
        table = self.tables[spec]
        deduped_df = first_per_key(df, spec.key, order_by) if order_by else df
        table.append(
            filter_new_keys(deduped_df, table.read(days), spec.key).withColumn(
                "loaded_at", timestamp_literal(utc_now())
            )
        )
