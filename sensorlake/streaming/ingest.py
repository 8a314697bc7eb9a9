"""Streaming ingestion of sensor files from the staging area into the warehouse."""

from __future__ import annotations

import json
import time
from dataclasses import asdict
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from sensorlake.model import FACT_KEY
from sensorlake.operators.facts import route_to_fact_tables
from sensorlake.operators.frames import get_split_points
from sensorlake.plans.loading import insert_facts
from sensorlake.plans.star_load import check_foreign_keys, store_dimensions
from sensorlake.plans.transformation import digested
from sensorlake.runtime import materialize
from sensorlake.sources.lake import ORPHAN_SCHEMA, Lake
from sensorlake.sources.staging import Batch
from sensorlake.sources.storage import Folder, temporary_folder, make_timestamped_name
from sensorlake.sources.table import Table
from sensorlake.streaming.base import StreamJob

FILES_PER_BATCH = 100_000
_BATCH_RANGE_SCHEMA = (
    "label string, deliveries array<string>, after string, last string"
)


class FileIngest(StreamJob):
    """Ingests staged deliveries one at a time, in file name order, using the same rules as the direct load.

    Spark's file source would pick up files in write order, including incomplete ones. Instead, each complete
    delivery is split into file name ranges, and the stream reads one range per micro-batch. The checkpoint tracks
    the processed ranges, and a delivery is retired once its last range is loaded.

    No watermark is needed: means never span files, and late files are always accepted. Replaying a batch is
    idempotent because only new keys are inserted. Orphan facts, whose sensor or location is not known yet, are held
    in `waiting_facts` and inserted with the batch that supplies the missing dimension row.
    """

    def __init__(self, lake: Lake, boundaries: DataFrame):
        super().__init__(lake.spark, f"{lake.path}/ingest")
        self._lake = lake
        self._boundaries = boundaries
        self._last_cut_ms = 0
        self.waiting_facts = Table(
            lake.spark, f"{self.path}/waiting_facts", ORPHAN_SCHEMA
        )

    def ingest(
        self, files_per_batch: int = FILES_PER_BATCH, every: str | None = None
    ) -> DataFrame:
        """Load and retire staged deliveries, once or at the interval `every`. Return the remaining orphan facts."""
        self._cut_new_deliveries(files_per_batch)
        ranges_df = (
            self.spark.readStream.schema(_BATCH_RANGE_SCHEMA)
            .option("maxFilesPerTrigger", 1)
            .json(f"{self.path}/ranges/*")
        )
        self.run(
            ranges_df,
            every,
            meanwhile=lambda: self._cut_new_deliveries(files_per_batch),
        )
        return self.waiting_facts.read()

    def writers(self, source_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"load": source_df.writeStream.foreachBatch(self._load_ranges)}

    def load_batch(self, batch: Batch) -> None:
        """Write a batch's dimensions, insert its facts and any resolved orphans, then save the remaining orphans."""
        lake = self._lake
        with digested(lake, lake.staging.files(batch)) as transformed, temporary_folder(
            lake.spark, "facts"
        ) as temp_dir:
            store_dimensions(lake, transformed, self._boundaries, batch)
            pending_df = self.waiting_facts.read().drop("reason")
            candidates_df = route_to_fact_tables(
                transformed.hourly.drop("reading_count")
            ).unionByName(pending_df)
            checked_df = materialize(check_foreign_keys(lake, candidates_df), temp_dir)
            insert_facts(
                lake.warehouse, checked_df.filter(col("reason").isNull()), ["file_name"]
            )
            orphans_df = checked_df.filter(col("reason").isNotNull())
            self.waiting_facts.replace(
                orphans_df.dropDuplicates(["fact_table", *FACT_KEY, "file_name"])
            )

    def _load_ranges(self, ranges_df: DataFrame, batch_id: int) -> None:
        for batch in (Batch(**row.asDict()) for row in ranges_df.collect()):
            if self._lake.staging.is_waiting(batch):
                self.load_batch(batch)
                if batch.last is None:
                    self._lake.staging.retire(batch)

    def _cut_new_deliveries(self, files_per_batch: int) -> None:
        staging = self._lake.staging
        job_dir = Folder(self.spark, self.path)
        for delivery in staging.next_batch().deliveries:
            if not job_dir.has(f"ranges/{delivery}"):
                split_points = get_split_points(
                    staging.file_names(Batch(delivery, [delivery])), files_per_batch
                )
                temp_dir = job_dir / "drafts" / make_timestamped_name()
                for range_index, bounds in enumerate(
                    pairwise([None, *split_points, None])
                ):
                    batch = Batch(f"{delivery}-{range_index:08d}", [delivery], *bounds)
                    # Keep modification times strictly increasing, since the file source reads the oldest file first.
                    self._last_cut_ms = max(
                        self._last_cut_ms + 1, time.time_ns() // 1_000_000
                    )
                    temp_dir.publish_text(
                        f"{range_index:08d}.json",
                        json.dumps(asdict(batch)),
                        self._last_cut_ms,
                    )
                temp_dir.move_to(job_dir / "ranges" / delivery)
