"""Jobs that crawl the archive and download its files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sensorlake.analytics import quality
from sensorlake.operators import links
from sensorlake.plans import extraction
from sensorlake.plans.extraction import DateRange
from sensorlake.sources.lake import MANIFEST_SCHEMA
from sensorlake.sources.snapshot import Snapshot

START_DATE, END_DATE = "2022-03-01", "2022-03-02"


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw href and position of every anchor on the saved listing pages."""
    pages = Snapshot(spark, data_dir).table("listing_pages")
    return links.extract_links(pages).select("page_id", "link_no", "url", "href")


def discover_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all daily folders in the archive, at its root or under a year folder."""
    return extraction.discover_folders(Snapshot(spark, data_dir).archive)


def index_archive_folders(
    spark: SparkSession,
    data_dir: str,
    start_date: str = START_DATE,
    end_date: str = END_DATE,
) -> DataFrame:
    """Register the daily folders in a date range and return the updated ledger with an `is_new` flag."""
    date_range = DateRange.parse(start_date, end_date)
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.restore(ledger=True)
    new_folders = extraction.register_folders(
        lake, snapshot.archive, date_range
    ).withColumn("is_new", lit(True))
    return (
        lake.ledger.folders()
        .join(new_folders, "folder", "left")
        .fillna({"is_new": False})
    )


def list_folder_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON manifest for every pending folder and read the entries back."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.restore(ledger=True)
    return lake.manifests.read(
        extraction.write_manifests(lake, snapshot.archive)
    ).select(*MANIFEST_SCHEMA)


def download_and_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download, validate and stage the files in every pending folder, and return the status of each URL."""
    snapshot = Snapshot(spark, data_dir)
    return extraction.download_pending(
        snapshot.restore(ledger=True), snapshot.archive
    ).drop("last_run")


def extract_archive(
    spark: SparkSession,
    data_dir: str,
    start_date: str = START_DATE,
    end_date: str = END_DATE,
) -> DataFrame:
    """Run the full extraction stage and return every ledger folder with this run's download counts."""
    date_range = DateRange.parse(start_date, end_date)
    snapshot = Snapshot(spark, data_dir)
    return extraction.extract(
        snapshot.restore(ledger=True), snapshot.archive, date_range
    )


def resume_extraction(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Resume an interrupted extraction folder by folder, skipping staged files, and return the status of each URL."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.restore(ledger=True, waiting=True, retired=True, bundle=True)
    for _ in range(runs):
        extraction.download_pending(
            lake, snapshot.archive, keep_staged=True, folders_per_commit=1
        )
    downloads = lake.downloads.read().join(lake.ledger.folders(), "folder")
    return downloads.selectExpr(
        "folder",
        "url",
        "status",
        "last_run",
        "attempts AS requests",
        "text_sha256",
        "processed AS folder_processed",
    )


def reconcile_archive_with_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive's loaded, pending and missing sensor files per day."""
    snapshot = Snapshot(spark, data_dir)
    return quality.reconcile(
        snapshot.table("listing_pages"), snapshot.waiting_files, snapshot.star
    )
