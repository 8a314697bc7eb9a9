"""The data lake: all data and state persisted by the jobs, under one root directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, concat, lit

from sensorlake.model import MEASURES, Measure
from sensorlake.operators.cleaning import ERROR_COLUMNS
from sensorlake.operators.facts import FACT_ROW_SCHEMA
from sensorlake.runtime import pin
from sensorlake.sources.staging import StagingArea
from sensorlake.sources.table import Partition, Report, Table
from sensorlake.sources.warehouse import Warehouse
from sensorlake.sources.zone import TransformedZone

MANIFEST_SCHEMA = {"folder": "string", "url": "string", "file_name": "string"}
# `attempts` counts a URL's requests across all runs; `last_run` is the per-folder run that made the latest request.
DOWNLOAD_SCHEMA = {
    **MANIFEST_SCHEMA,
    "status": "string",
    "attempts": "int",
    "text_sha256": "string",
    "last_run": "int",
}
ORPHAN_SCHEMA = {**FACT_ROW_SCHEMA, "file_name": "string", "reason": "string"}
FILE_OUTCOME_SCHEMA = {
    "object_key": "string",
    "outcome": "string",
    "new_key": "string",
    "data_rows": "bigint",
    "kept_rows": "bigint",
    "concentration_rows": "bigint",
    "temperature_rows": "bigint",
}
DAILY_SUMMARY_SCHEMA = {
    "location_id": "bigint",
    "day": "date",
    "fact_rows": "bigint",
    "mean_p_1": "double",
    "max_p_1": "double",
    "mean_p_2": "double",
    "max_p_2": "double",
}
_FOLDER_PARTITION = Partition("listing", "string", lambda: concat(lit("/"), "folder"))


class Ledger:
    """Tracks registered day folders. The ledger is append-only, so a processed folder never reverts to pending."""

    def __init__(self, spark: SparkSession, path: str):
        self.entries = Table(spark, path, {"folder": "string", "processed": "boolean"})

    def folders(self) -> DataFrame:
        """Return one row (folder, processed) per folder."""
        return (
            self.entries.read()
            .groupBy("folder")
            .agg(bool_or("processed").alias("processed"))
        )

    def pending(self) -> DataFrame:
        """Return all unprocessed folders, regardless of date."""
        return self.folders().filter(~col("processed")).select("folder")

    def register(self, folders_df: DataFrame) -> DataFrame:
        """Append unregistered folders as pending and return them. The input folders must be distinct."""
        new_folders_df = pin(
            folders_df.select("folder").join(self.entries.read(), "folder", "left_anti")
        )
        self.entries.append(new_folders_df.withColumn("processed", lit(False)))
        return new_folders_df

    def mark_processed(self, folders_df: DataFrame) -> None:
        """Record that all files in the given folders have been downloaded."""
        self.entries.append(folders_df.select("folder", lit(True).alias("processed")))


class Quarantine:
    """Records rejected during loads, with the reasons. Rejected files are tracked by the staging area."""

    def __init__(self, spark: SparkSession, path: str):
        line_cols = {"line_no": "bigint", "line": "string"}
        location_cols = {
            "location_id": "bigint",
            "latitude": "double",
            "longitude": "double",
        }
        self.readings = Report(
            spark,
            f"{path}/readings",
            {"file_name": "string", **line_cols, **ERROR_COLUMNS},
        )
        self.unplaced_locations = Report(
            spark,
            f"{path}/unplaced_locations",
            {**location_cols, "file_name": "string"},
        )
        self.malformed_rows = Report(
            spark,
            f"{path}/malformed",
            {"object_key": "string", **line_cols, "fault": "string"},
        )
        self.orphan_facts = Report(spark, f"{path}/orphans", ORPHAN_SCHEMA)


class Lake:
    """The persisted state of one deployment. `path` may be on any file system accessible to all executors.

    `measures` defines the five measures and the valid ranges used to clean readings during loads.
    """

    def __init__(
        self, spark: SparkSession, path: str, measures: Sequence[Measure] = MEASURES
    ):
        self.spark = spark
        self.measures = measures
        self.path = path = path.rstrip("/")
        self.ledger = Ledger(spark, f"{path}/ledger")
        self.manifests = Table(
            spark,
            f"{path}/manifests",
            MANIFEST_SCHEMA,
            _FOLDER_PARTITION,
            file_format="json",
        )
        self.downloads = Table(
            spark, f"{path}/downloads", DOWNLOAD_SCHEMA, _FOLDER_PARTITION
        )
        self.staging = StagingArea(spark, f"{path}/staging")
        self.file_outcomes = Report(spark, f"{path}/file_outcomes", FILE_OUTCOME_SCHEMA)
        self.zone = TransformedZone(spark, f"{path}/transformed")
        self.warehouse = Warehouse(spark, f"{path}/warehouse")
        self.quarantine = Quarantine(spark, f"{path}/quarantine")
        self.daily_summary = Table(
            spark,
            f"{path}/summary",
            DAILY_SUMMARY_SCHEMA,
            Partition("day", "date"),
            ["location_id"],
        )
        self.summarised_files = Table(
            spark, f"{path}/summarised_files", {"day": "string", "signature": "string"}
        )
        self.reclaimable = Report(
            spark, f"{path}/reclaimable", {"path": "string", "size_bytes": "bigint"}
        )

    def unused_folders(self) -> list[str]:
        """List the directories across the lake that were superseded or left behind by interrupted jobs."""
        tracking_tables = [
            self.ledger.entries,
            self.manifests,
            self.downloads,
            self.file_outcomes,
            self.staging.refused,
        ]
        summary_tables = [self.daily_summary, self.summarised_files, self.reclaimable]
        tables = [
            *tracking_tables,
            *vars(self.quarantine).values(),
            *self.warehouse.tables.values(),
            *summary_tables,
        ]
        return [
            folder
            for store in (self.staging, self.zone, *tables)
            for folder in store.unused_folders()
        ]
