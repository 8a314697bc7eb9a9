"""Batch and streaming jobs that load the warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorlake.analytics.lookups import with_dimensions
from sensorlake.functions.clock import utc_now
from sensorlake.model import DIMENSIONS, FACTS, TABLES
from sensorlake.operators.dimensions import union_dimensions
from sensorlake.operators.facts import FACT_ROW_SCHEMA, union_facts
from sensorlake.plans import loading, reclaiming, star_load, transformation
from sensorlake.queries.archive import END_DATE, START_DATE
from sensorlake.runtime import repartition_small_scan
from sensorlake.sources.snapshot import Snapshot
from sensorlake.sources.warehouse import Warehouse
from sensorlake.streaming.feed import split_by_arrival
from sensorlake.streaming.ingest import FILES_PER_BATCH, FileIngest


def run_archive_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    start_date: str = START_DATE,
    end_date: str = END_DATE,
) -> DataFrame:
    """Run the full pipeline from archive to star schema and return the new facts joined to their dimensions."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.restore(TABLES, ledger=True, waiting=True, bundle=True)
    start_time = utc_now()
    star_load.run(lake, snapshot.archive, snapshot.boundaries, start_date, end_date)
    return _join_dimensions(
        lake.warehouse.facts_added_since(start_time), lake.warehouse
    )


def load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending sensor files directly into all five tables and return all facts with an `is_new` flag."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.restore(TABLES, waiting=True)
    start_time = utc_now()
    star_load.load_waiting_files(lake, snapshot.boundaries)
    return _read_all_facts(lake.warehouse, start_time)


def orphan_fact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending sensor files and return the hourly rows rejected for a missing sensor or location, with reasons."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.restore(TABLES, waiting=True, bundle=True)
    star_load.load_waiting_files(lake, snapshot.boundaries)
    return lake.quarantine.orphan_facts.read().drop("batch")


def transform_and_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending sensor files via the transformed zone and return all facts with an `is_new` flag."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.restore(TABLES, waiting=True, bundle=True)
    start_time = utc_now()
    transformation.transform(lake, snapshot.boundaries)
    loading.load(lake)
    return _read_all_facts(lake.warehouse, start_time)


def ingest_new_files(
    spark: SparkSession,
    data_dir: str,
    num_chunks: int = 3,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream pending files in chunks, restarting after each, and return the new facts with their source files."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.restore(TABLES)
    start_time = utc_now()
    for files in split_by_arrival(snapshot.waiting_files, "file_name", num_chunks):
        lake.staging.deliver(files)
        FileIngest(lake, snapshot.boundaries).ingest(files_per_batch)
    return lake.warehouse.facts_added_since(start_time).select(
        *FACT_ROW_SCHEMA, "file_name"
    )


def replay_processed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from processed files and return input, orphan, added and ignored row counts per fact table and day."""
    snapshot = Snapshot(spark, data_dir)
    return star_load.replay_retired_files(
        snapshot.restore(TABLES, waiting=True, retired=True, bundle=True),
        snapshot.boundaries,
    )


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from all staged files and return its facts joined to their dimensions."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.restore(waiting=True, retired=True, bundle=True)
    star_load.rebuild(lake, snapshot.boundaries, replace=True)
    star = lake.warehouse.star()
    return _join_dimensions(
        union_facts({spec: star[spec] for spec in FACTS}), lake.warehouse
    )


def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transformed sensor, location and time files and return all dimension rows with an `is_new` flag."""
    lake = Snapshot(spark, data_dir).restore(DIMENSIONS, transformed=True)
    start_time = utc_now()
    loading.load_dimensions(lake)
    return union_dimensions(
        {spec: lake.warehouse.read_since(spec, start_time) for spec in DIMENSIONS},
        ["is_new"],
    )


def load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full loading stage on the transformed files and return all facts with an `is_new` flag."""
    lake = Snapshot(spark, data_dir).restore(TABLES, transformed=True)
    start_time = utc_now()
    loading.load(lake)
    return _read_all_facts(lake.warehouse, start_time)


def audit_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the transformed fact rows that the loading stage skips, with the reason for each."""
    snapshot = Snapshot(spark, data_dir)
    return loading.audit(
        repartition_small_scan(snapshot.table("transformed_files"), "object_key"),
        snapshot.star,
    )


def reclaim_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transformed files, save their orphan rows, and report each file's size and whether it can be deleted."""
    lake = Snapshot(spark, data_dir).restore(TABLES, transformed=True)
    loading.load(lake)
    return reclaiming.reclaim(lake)


def _read_all_facts(warehouse: Warehouse, start_time: datetime) -> DataFrame:
    return union_facts(
        {spec: warehouse.read_since(spec, start_time) for spec in FACTS}, ["is_new"]
    )


def _join_dimensions(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    wide_facts = with_dimensions(facts, warehouse.star())
    return wide_facts.select(
        *FACT_ROW_SCHEMA,
        "ts",
        "sensor_type",
        "is_indoor",
        "city",
        "country",
        "timezone",
    )
