"""Snapshots of pipeline state, stored in one directory with one Parquet table per stage.

Reports read a snapshot directly. A job that modifies state restores the parts it needs into a separate lake and runs
there, so it can be tested on real data without modifying the snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from sensorlake.model import FACTS, RAW_READING_SCHEMA, TABLES, TableSpec, to_ddl
from sensorlake.runtime import (
    new_scratch_path,
    repartition_small_scan,
    run_concurrently,
)
from sensorlake.sources.archive import RecordedArchive
from sensorlake.sources.boundaries import BOUNDARY_SCHEMA
from sensorlake.sources.lake import Lake
from sensorlake.sources.staging import RETIRED_PREFIX, WAITING_PREFIX
from sensorlake.sources.storage import Folder
from sensorlake.sources.table import TIME_ID_DAY_PARTITION, Table
from sensorlake.star import StarSchema

ARCHIVE_ROOT = "https://archive.example/"

SCHEMAS = {
    "listing_pages": {
        "page_id": "bigint",
        "url": "string",
        "fetched_at": "timestamp_ntz",
        "html": "string",
    },
    "folder_ledger": {"folder": "string", "processed": "boolean"},
    "archive_responses": {
        "url": "string",
        "attempt": "bigint",
        "http_status": "int",
        "body": "binary",
    },
    "staged_files": {
        "object_key": "string",
        "staged_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "raw_readings": RAW_READING_SCHEMA,
    "transformed_files": {"object_key": "string", "csv_text": "string"},
    "boundaries": BOUNDARY_SCHEMA,
    **{spec.name: spec.columns for spec in TABLES},
}


class Snapshot:
    """A directory with a `<table>.parquet` per entry in `SCHEMAS`. Only the tables a job reads need to exist."""

    def __init__(
        self, spark: SparkSession, folder: str, archive_root: str = ARCHIVE_ROOT
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.archive = RecordedArchive(
            archive_root,
            lambda: self.table("listing_pages"),
            lambda: self.table("archive_responses"),
        )
        self.star = StarSchema(self._warehouse_table)

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(SCHEMAS[table_name])).parquet(
            self.path(table_name)
        )

    @property
    def readings(self) -> DataFrame:
        return self.table("raw_readings")

    @property
    def boundaries(self) -> DataFrame:
        return self.table("boundaries")

    @property
    def staged_files(self) -> DataFrame:
        """Pending and processed files, as (object_key, csv_text)."""
        return self.table("staged_files").drop("staged_at")

    @property
    def waiting_files(self) -> DataFrame:
        """Pending files (file_name, csv_text) that have not been loaded yet."""
        return self._staged_under(WAITING_PREFIX)

    @property
    def retired_files(self) -> DataFrame:
        """Processed files (file_name, csv_text) loaded by previous runs."""
        return self._staged_under(RETIRED_PREFIX)

    def restore(
        self,
        table_specs: Sequence[TableSpec] = (),
        *,
        ledger: bool = False,
        waiting: bool = False,
        retired: bool = False,
        transformed: bool = False,
        bundle: bool = False,
        path: str | None = None,
    ) -> Lake:
        """Restore the given warehouse tables and selected components into a new lake.

        Staged files are restored individually, or packed into Parquet if `bundle` is set. With `path`, the tables are
        copied there. Otherwise the lake is created in scratch storage and references their rows without copying.
        """
        if path and Folder(self.spark, path).names():
            raise FileExistsError(f"{path} is not empty.")
        lake = Lake(self.spark, path or new_scratch_path(self.spark, "lake"))
        source_dfs = {
            lake.warehouse.tables[spec]: self.table(spec.name) for spec in table_specs
        }
        if ledger:
            source_dfs[lake.ledger.entries] = self.table("folder_ledger")
        load_table = Table.append if path else Table.borrow
        run_concurrently(
            self.spark,
            *(partial(load_table, table, df) for table, df in source_dfs.items()),
        )
        if waiting:
            lake.staging.deliver(self.waiting_files, bundle)
        if retired:
            lake.staging.deliver(self.retired_files, bundle, retired=True)
        if transformed:
            lake.zone.import_files(self.table("transformed_files"))
        return lake

    def _staged_under(self, prefix: str) -> DataFrame:
        files_df = self.staged_files.filter(col("object_key").startswith(prefix))
        file_name = substr("object_key", lit(len(prefix) + 1))
        return repartition_small_scan(
            files_df.select(file_name.alias("file_name"), "csv_text"), "file_name"
        )

    def _warehouse_table(self, spec: TableSpec) -> DataFrame:
        df = self.table(spec.name)
        return TIME_ID_DAY_PARTITION.add_to(df) if spec in FACTS else df


def open_star_schema(spark: SparkSession, folder: str) -> StarSchema:
    """Open the star schema in `folder`, which may be the root of a lake or a snapshot."""
    if Folder(spark, str(folder)).has("warehouse"):
        return Lake(spark, str(folder)).warehouse.star()
    return Snapshot(spark, folder).star
