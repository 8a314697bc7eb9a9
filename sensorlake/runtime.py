"""Spark session setup, shared scratch storage and common execution helpers."""

from __future__ import annotations

import atexit
import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

BROADCAST_ROW_LIMIT = 500_000
ROWS_PER_TASK = 500_000


def start_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("sensorlake").config(
        map={**SESSION_DEFAULTS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate results, which every executor can reach: `spark.checkpoint.dir`.

    Only a single-machine session that leaves the setting unset gets a temporary folder, until the program ends.
    """
    sc = spark.sparkContext
    conf_dir = (spark.conf.get("spark.checkpoint.dir", None) or "").rstrip("/")
    current_dir = sc.getCheckpointDir()
    if conf_dir:
        if current_dir is None or f"{urlsplit(conf_dir).path}/" not in current_dir:
            sc.setCheckpointDir(conf_dir)
        return conf_dir
    if current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="sensorlake-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(Path(temp_dir.name).as_uri())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to truncate lineage, using storage that survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(
    rows: DataFrame, path: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write `rows` to Parquet and read them back. Unlike `pin`, this gives column pruning and accurate size stats."""
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "rows")
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def bucketed(rows: DataFrame, key: str, order: Sequence[str]) -> Iterator[DataFrame]:
    """Yield `rows` as a table bucketed by `key`, so Spark knows the partitioning. The table is dropped on exit."""
    spark = rows.sparkSession
    table_name = f"default.sensorlake_{uuid.uuid4().hex[:12]}"
    num_buckets = fixed_task_count(spark)
    path = new_scratch_path(spark, "buckets")
    writer = (
        rows.repartition(num_buckets, key)
        .write.bucketBy(num_buckets, key)
        .sortBy(key, *order)
    )
    writer.saveAsTable(table_name, "parquet", path=path)
    try:
        yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow DataFrame if `row_count` is within the limit; otherwise leave it to a shuffle join."""
    return broadcast(rows) if row_count <= BROADCAST_ROW_LIMIT else rows


def hint_hash_join(rows: DataFrame) -> DataFrame:
    """Hint a broadcast or shuffle hash join, to avoid sorting the other side. Expects narrow rows with unique keys."""
    return rows.hint(
        "broadcast" if rows.count() <= BROADCAST_ROW_LIMIT else "shuffle_hash"
    )


def repartition_small_scan(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan of expensive rows across all cores, unless it has more partitions than cores."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores, key)
        if rows.rdd.getNumPartitions() <= num_cores
        else rows
    )


def fixed_task_count(spark: SparkSession) -> int:
    """For a shuffle that adaptive execution cannot resize: `spark.sql.shuffle.partitions` if set, else one per core."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def task_count_for(spark: SparkSession, row_count: int) -> int:
    """Return the task count for a shuffle followed by a sort, scaled to keep the rows per task bounded."""
    return max(fixed_task_count(spark), math.ceil(row_count / ROWS_PER_TASK))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle cores."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config. Keys that already have the requested value are neither set nor restored.

    Threads share the session, so use this once around the whole job and never inside `run_concurrently`.
    """
    previous_conf = {
        key: old
        for key, value in values.items()
        if (old := spark.conf.get(key, None)) != value
    }
    for key in previous_conf:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
