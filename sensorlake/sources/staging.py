"""The staging area for downloaded sensor files, which are either pending (waiting) or processed (retired).

    files/new/<xx>/<file name>                    the inbox, where any producer may drop a complete file
    files/new/<file name>                         the unsharded inbox, for low-volume producers
    files/new/<delivery>/files/<xx>/<file name>   files staged together, sharded across 256 directories
    files/new/<delivery>/index/*.parquet          their names, plus the contents of bundled files
    files/processed/<delivery>/...                processed deliveries, with the same layout

`<xx>` is the last two hex digits of the CRC-32 of the file name. Only executors list these shards, whereas files
directly under `files/new` are also listed by the driver when it discovers deliveries.

Tasks look up file names in the index, so a delivery is never listed, regardless of its size. A single rename commits
a delivery or marks it as processed, and a load scans only pending deliveries rather than the full history.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, expr, lit, split

from sensorlake.model import to_ddl
from sensorlake.operators.frames import (
    create_empty_df,
    find_superseded_ranks,
    union_by_name,
    anti_join_large_rows,
)
from sensorlake.runtime import settings
from sensorlake.sources.files import (
    SUB_FOLDER_PATTERN,
    WHOLE_FILE_SETTINGS,
    HashedFiles,
)
from sensorlake.sources.storage import (
    TIMESTAMPED_NAME_PATTERN,
    Folder,
    make_timestamped_name,
)
from sensorlake.sources.table import Report

log = logging.getLogger(__name__)

# An object key is one of these prefixes followed by the file name.
WAITING_PREFIX = "files/new/"
RETIRED_PREFIX = "files/processed/"

_INDEX_SCHEMA = {"file_name": "string", "csv_text": "string"}
_REJECTION_SCHEMA = {
    "file_name": "string",
    "reason": "string",
    "missing_columns": "string",
    "deliveries": "array<string>",
}


@dataclass(frozen=True)
class Batch:
    """A set of pending deliveries, optionally limited to file names in the range (`after`, `last`].

    The `label` is stable until the batch is marked as processed, so reruns can be detected.
    """

    label: str
    deliveries: Sequence[str]
    after: str | None = None
    last: str | None = None


class StagingArea:
    """Stores staged files. For duplicate file names, the latest version that was not rejected takes precedence."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.refused = Report(spark, f"{path}/refused", _REJECTION_SCHEMA)
        self._root = Folder(spark, path)
        self._new, self._processed = (
            self._root / WAITING_PREFIX,
            self._root / RETIRED_PREFIX,
        )
        self._lock = threading.Lock()

    def deliver(
        self, files_df: DataFrame, bundle: bool = False, retired: bool = False
    ) -> None:
        """Atomically stage files (file_name, csv_text) without modifying them. File names must be unique.

        With `bundle`, the contents are packed into the Parquet index. Files with unsafe names are always bundled.
        """
        temp_dir = self._attempt()
        index_df = files_df.select(*_INDEX_SCHEMA)
        index_df = (
            index_df
            if bundle
            else HashedFiles((temp_dir / "files").uri).write(index_df)
        )
        with settings(index_df.sparkSession, WHOLE_FILE_SETTINGS):
            index_df.write.parquet((temp_dir / "index").uri)
        with self._lock:
            self._take_in_inbox()
            temp_dir.move_to(
                (self._processed if retired else self._new) / make_timestamped_name()
            )

    def next_batch(self) -> Batch:
        """Ingest the inbox and return a batch of all pending deliveries."""
        with self._lock:
            self._take_in_inbox()
            deliveries = self._waiting()
        return Batch(deliveries[0] if deliveries else "empty", deliveries)

    def is_waiting(self, batch: Batch) -> bool:
        with self._lock:
            return set(batch.deliveries) <= set(self._waiting())

    def files(self, batch: Batch | None = None) -> DataFrame:
        """Return the files (file_name, csv_text) in a batch, defaulting to all pending files."""
        return self._files(WAITING_PREFIX, batch or self.next_batch())

    def file_names(self, batch: Batch | None = None) -> DataFrame:
        """Return every `file_name` in a batch, or in all pending and processed deliveries, regardless of content."""
        batches = {WAITING_PREFIX: batch} if batch else self._everything()
        return union_by_name(
            self._index(prefix, batch) for prefix, batch in batches.items()
        ).select("file_name")

    def listing(self) -> DataFrame:
        """Return all pending and processed files as (object_key, csv_text)."""
        return union_by_name(
            self._files(prefix, batch).select(
                concat(lit(prefix), "file_name").alias("object_key"), "csv_text"
            )
            for prefix, batch in self._everything().items()
        )

    def refuse(self, rejected_df: DataFrame, batch: Batch) -> None:
        """Quarantine a batch's rejected files (file_name, reason, missing_columns), recording its delivery IDs."""
        delivery_ids = split(
            lit(" ".join(map(_get_delivery_id, batch.deliveries))), " "
        )
        self.refused.record(
            rejected_df.withColumn("deliveries", delivery_ids), batch.label
        )

    def retire(self, batch: Batch) -> None:
        """Move a batch's deliveries to `files/processed`. A commit marker in the last delivery makes this atomic."""
        if batch.deliveries:
            last_delivery = batch.deliveries[-1]
            with self._lock:
                (self._new / last_delivery / "loads").publish_text(
                    last_delivery, "\n".join(batch.deliveries)
                )
                self._waiting()
            log.info("Retired %d deliveries", len(batch.deliveries))

    def requeue(self) -> None:
        """Move all processed files back to pending, superseding any pending files with the same name."""
        for name in self._everything()[RETIRED_PREFIX].deliveries:
            (self._processed / name).move_to(
                self._new / make_timestamped_name(_get_delivery_id(name))
            )

    def bundle_retired(self) -> None:
        """Compact individually stored processed files into a bundle, so a replay does not have to open each one."""
        deliveries = list(self._everything()[RETIRED_PREFIX].deliveries)
        while deliveries and not (self._processed / deliveries[0]).has("files"):
            deliveries.pop(0)
        if deliveries:
            self.deliver(
                self._files(RETIRED_PREFIX, Batch("", deliveries)),
                bundle=True,
                retired=True,
            )
            for name in deliveries:
                (self._processed / name).move_to(self._root / "bundled" / name)

    def unused_folders(self) -> list[str]:
        """List incomplete or already compacted deliveries. They are safe to delete while no job is running."""
        return (self._root / "attempts").uris() + (self._root / "bundled").uris()

    def _attempt(self) -> Folder:
        return self._root / "attempts" / make_timestamped_name()

    def _everything(self) -> dict[str, Batch]:
        return {
            WAITING_PREFIX: self.next_batch(),
            RETIRED_PREFIX: Batch("", self._processed.names()),
        }

    def _waiting(self) -> list[str]:
        """Move deliveries listed in a commit marker to `files/processed`, then return the rest, oldest first."""
        pending = [
            name
            for name in self._new.names()
            if TIMESTAMPED_NAME_PATTERN.fullmatch(name)
        ]
        for committed in [
            name for name in pending if self._new.has(f"{name}/loads/{name}")
        ]:
            for name in self._new.read_text(f"{committed}/loads/{committed}").split():
                if name in pending:
                    (self._new / name).move_to(
                        self._processed / make_timestamped_name(_get_delivery_id(name))
                    )
                    pending.remove(name)
        return pending

    def _take_in_inbox(self) -> None:
        """Create a delivery from the files in the inbox, first completing any intake left by an interrupted job."""
        intake_dir = self._root / "intake"
        inbox_uri = self._new.uri
        if intake_dir.exists():
            self._deliver_intake(intake_dir)
        names = [
            name
            for name in self._new.names()
            if not TIMESTAMPED_NAME_PATTERN.fullmatch(name)
        ]
        shard_dirs = (
            self._new / name for name in names if SUB_FOLDER_PATTERN.fullmatch(name)
        )
        source_uris = [
            shard_dir.uri for shard_dir in shard_dirs if not shard_dir.is_file()
        ]
        if any(Folder(self.spark, f"{inbox_uri}/{name}").is_file() for name in names):
            source_uris.append(inbox_uri)
        if source_uris:
            HashedFiles((intake_dir / "files").uri).move_in(self.spark, source_uris)
            if intake_dir.exists():
                self._deliver_intake(intake_dir)

    def _deliver_intake(self, intake_dir: Folder) -> None:
        if not intake_dir.has("index"):
            temp_dir = self._attempt()
            HashedFiles((intake_dir / "files").uri).names(self.spark).write.parquet(
                temp_dir.uri
            )
            temp_dir.move_to(intake_dir / "index")
        intake_dir.move_to(self._new / make_timestamped_name())

    def _index(self, prefix: str, batch: Batch) -> DataFrame:
        """Read a batch's index, adding `folder`, `delivery` and `age`. The latest delivery has the lowest `age`."""
        if batch.deliveries:
            paths = [f"{self.path}/{prefix}{name}/index" for name in batch.deliveries]
            folder = expr("split_part(_metadata.file_path, '/', -3)")
            index_df = (
                self.spark.read.schema(to_ddl(_INDEX_SCHEMA))
                .parquet(*paths)
                .withColumn("folder", folder)
            )
        else:
            index_df = create_empty_df(
                self.spark, {**_INDEX_SCHEMA, "folder": "string"}
            )
        index_df = (
            index_df
            if batch.after is None
            else index_df.filter(col("file_name") > batch.after)
        )
        index_df = (
            index_df
            if batch.last is None
            else index_df.filter(col("file_name") <= batch.last)
        )
        age_expr = "-CAST(split_part(folder, '-', 1) AS decimal(20)) AS age"
        return index_df.selectExpr(
            "*", "split_part(folder, '-', 2) AS delivery", age_expr
        )

    def _unrefused(self, prefix: str, batch: Batch) -> DataFrame:
        """Return a batch's index, excluding files rejected by previous loads."""
        index_df = self._index(prefix, batch)
        if not any(
            self._root.has(f"{prefix}{name}/loads") for name in batch.deliveries
        ):
            return index_df
        rejected_df = self.refused.read().filter(col("batch") != batch.label)
        return anti_join_large_rows(
            index_df,
            rejected_df.select(explode("deliveries").alias("delivery"), "file_name"),
        )

    def _files(self, prefix: str, batch: Batch) -> DataFrame:
        """Read a batch's files, excluding rejected and superseded ones, which are found without reading contents."""
        index_df = self._unrefused(prefix, batch)
        if len(batch.deliveries) > 1:
            index_df = anti_join_large_rows(
                index_df, find_superseded_ranks(index_df, "file_name", "age")
            )
        if not any(
            self._root.has(f"{prefix}{name}/files") for name in batch.deliveries
        ):
            return index_df.select(*_INDEX_SCHEMA)
        unbundled_df = index_df.filter("csv_text IS NULL").selectExpr(
            "file_name", "concat(folder, '/files') AS folder"
        )
        contents_df = HashedFiles((self._root / prefix).uri).read(unbundled_df)
        return (
            index_df.filter("csv_text IS NOT NULL")
            .select(*_INDEX_SCHEMA)
            .union(contents_df)
        )


def _get_delivery_id(delivery: str) -> str:
    """Return the ID part of a delivery's name, which is stable when the delivery is processed or requeued."""
    return delivery.partition("-")[2]
