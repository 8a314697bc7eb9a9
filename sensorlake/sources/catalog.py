"""Register the warehouse as external Parquet tables in the Spark catalog, so SQL can query them by name."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from sensorlake.model import FACTS, SHORT_TIME_NAMES, TABLES, TableSpec, to_ddl
from sensorlake.sources.storage import Folder

_COMMENT_PREFIX = "sensorlake warehouse at "


class SqlTables:
    """Manages catalog entries, tagged with a comment naming their warehouse. Untagged entries are never modified."""

    def __init__(self, spark: SparkSession, warehouse_path: str):
        self.spark = spark
        self._root = Folder(spark, warehouse_path)
        self._databases = self._root / "_databases"

    def require_free(self, database: str) -> None:
        """Raise if the database name is invalid or any of the five table names is used by a non-warehouse table."""
        if not re.fullmatch(r"[A-Za-z0-9]\w*", database, re.ASCII):
            raise ValueError(f"{database!r} is not the name of a database.")
        if conflicts := [
            spec.name
            for spec in TABLES
            if self._is_foreign(f"`{database}`.{spec.name}")
        ]:
            raise ValueError(
                f"The database {database} has other tables called {', '.join(conflicts)}."
            )

    def register(self, database: str = "default") -> None:
        """Register the tables, and create views named after their short labels unless those names conflict.

        Fact tables are partitioned by `day`. The `time` view aliases its columns as timestamp, year and month.
        """
        self.require_free(database)
        run_sql = self.spark.sql
        comment = f"COMMENT {_quote_sql_string(_COMMENT_PREFIX + self._root.uri)}"
        run_sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        if not self._databases.has(database):
            self._databases.publish_text(database, "")
        for spec in TABLES:
            table = f"`{database}`.{spec.name}"
            view = f"`{database}`.`{spec.label}`"
            columns = {**spec.columns, "day": "date"} if spec in FACTS else spec.columns
            layout = f"{'PARTITIONED BY (day)' * (spec in FACTS)} LOCATION {_quote_sql_string((self._root / spec.name).uri)}"
            (self._root / spec.name).make()
            # The tables are external, so dropping one does not delete its data files.
            run_sql(f"DROP TABLE IF EXISTS {table}")
            run_sql(
                f"CREATE TABLE {table} ({to_ddl(columns)}) USING parquet {layout} {comment}"
            )
            self.refresh(spec)
            if not self._is_foreign(view):
                select_list = ", ".join(
                    f"`{name}` AS `{SHORT_TIME_NAMES.get(name, name)}`"
                    for name in columns
                )
                run_sql(
                    f"CREATE OR REPLACE VIEW {view} {comment} AS SELECT {select_list} FROM {table}"
                )

    def refresh(self, spec: TableSpec) -> None:
        """Refresh a table's file and partition metadata in every database where this warehouse is registered."""
        for database in self._databases.names():
            table = f"`{database}`.{spec.name}"
            if self._comment(table) == _COMMENT_PREFIX + self._root.uri:
                self.spark.sql(
                    f"REPAIR TABLE {table} SYNC PARTITIONS"
                    if spec in FACTS
                    else f"REFRESH TABLE {table}"
                )

    def _comment(self, table_name: str) -> str | None:
        catalog = self.spark.catalog
        return (
            (catalog.getTable(table_name).description or "")
            if catalog.tableExists(table_name)
            else None
        )

    def _is_foreign(self, table_name: str) -> bool:
        comment = self._comment(table_name)
        return comment is not None and not comment.startswith(_COMMENT_PREFIX)


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
