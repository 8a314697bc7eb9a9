"""Base classes and helpers for streaming jobs: checkpointing, exactly-once batches and late data handling."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, explode, lit, pmod
from pyspark.sql.streaming import DataStreamWriter

from sensorlake.functions.clock import as_instant, timestamp_literal
from sensorlake.model import RAW_READING_SCHEMA, to_ddl
from sensorlake.runtime import BROADCAST_ROW_LIMIT, fixed_task_count, settings
from sensorlake.sources.files import SMALL_FILE_SETTINGS
from sensorlake.sources.table import Partition, Table

# Allowed lateness. A reading is timely if ts <= staged_at < ts + MAX_DELAY.
MAX_DELAY = timedelta(hours=72)

# Separates finalized (settled) rows, which no timely reading can change, from the few rewritten in each batch.
SETTLED_PARTITION = Partition("settled", "boolean")
UNSETTLED_PARTITION_VALUES = ("false",)

_NUM_SALT_BUCKETS = 64


class StreamJob(ABC):
    """A group of streaming queries that store their checkpoints and output under `path` and resume from there."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's unstarted stream writers for `source`, keyed by name."""

    def run(
        self,
        source: DataFrame,
        every: str | None = None,
        meanwhile: Callable[[], None] | None = None,
    ) -> None:
        """Process the available data and stop, or keep running with the trigger interval `every`, e.g. '1 minute'.

        With an interval, `meanwhile` is called about once a second. If one query fails, the others are stopped.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with settings(self.spark, self._settings()), ExitStack() as stack:
            queries = []
            for name, writer in self.writers(source).items():
                queries.append(
                    writer.trigger(**trigger).start(
                        checkpointLocation=f"{self.path}/checkpoints/{name}"
                    )
                )
                stack.callback(queries[-1].stop)
            while queries:
                queries = [query for query in queries if not query.awaitTermination(1)]
                if every and meanwhile:
                    meanwhile()

    def _settings(self) -> dict[str, str]:
        return {
            **SMALL_FILE_SETTINGS,
            "spark.sql.shuffle.partitions": str(fixed_task_count(self.spark)),
            # By default, the file source launches a separate listing task for each file in a batch.
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                self.spark.sparkContext.defaultParallelism
            ),
            # None of these jobs emit output just because the watermark advances, so skip no-data micro-batches.
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        }


class ReadingJob(StreamJob):
    """A streaming job that applies each micro-batch of raw readings to the `output` table exactly once."""

    output: Table
    output_mode = "append"

    @abstractmethod
    def prepare(self, raw_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a prepared micro-batch to `output` in a single write, named with `batch_write_name`."""

    def result(self) -> DataFrame:
        """Return the current contents of the output table, without its partition column."""
        df = self.output.read()
        return df.drop(self.output.partition.name) if self.output.partition else df

    def is_done(self, batch_id: int) -> bool:
        """Return whether all of the batch's writes have been committed."""
        return self.output.has_write(batch_write_name(batch_id))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch unless already committed. A replayed batch is still consumed so Spark saves its state."""
        if self.is_done(batch_id):
            batch_df.write.format("noop").mode("append").save()
        else:
            # Spark disables AQE for stateful streams; re-enable it for the batch operations that follow.
            with settings(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                self.apply(batch_df, batch_id)

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "output": self.prepare(source)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
        }


class TimelyReadingJob(ReadingJob):
    """A job that bounds its state by processing only timely readings. Input must arrive in staged_at order."""

    def untimely(self) -> DataFrame:
        """Read the side output: the full raw readings that were too late, future-dated or missing a timestamp."""
        return self.spark.read.schema(to_ddl(RAW_READING_SCHEMA)).parquet(
            f"{self.path}/untimely"
        )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        delay = col("staged_at") - col("ts")
        is_timely = coalesce(
            (col("staged_at") >= col("ts")) & (delay < lit(MAX_DELAY)), lit(False)
        )
        side_output = (
            source.filter(~is_timely)
            .writeStream.format("parquet")
            .option("path", f"{self.path}/untimely")
        )
        return {**super().writers(source.filter(is_timely)), "untimely": side_output}


def batch_write_name(batch_id: int) -> str:
    """Return the write name for a batch, used as an idempotency key to detect batches already committed."""
    return f"batch-{batch_id:010d}"


def with_event_time(
    timely_df: DataFrame, event_time_col: str, columns: Sequence[str | Column]
) -> DataFrame:
    """Select `columns` plus an event time column, with a watermark that never drops a timely reading."""
    df = timely_df.select(*columns, as_instant(col("ts")).alias(event_time_col))
    return df.withWatermark(
        event_time_col, f"{MAX_DELAY // timedelta(seconds=1) + 1} seconds"
    )


def join_static_dimension(
    readings_df: DataFrame,
    dim_df: DataFrame,
    join_key: str,
    row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Inner join streaming readings with a static dimension that has one row per join key.

    Stateful streams have no runtime skew handling, so a dimension that is too large to broadcast is salted:
    it is replicated across salt buckets, and each reading is hashed to one bucket.
    """
    if dim_df.count() <= row_limit:
        return readings_df.join(broadcast(dim_df), join_key)
    replicated_dim_df = dim_df.withColumn(
        "salt", explode(lit(list(range(_NUM_SALT_BUCKETS))))
    )
    salted_df = readings_df.withColumn(
        "salt", pmod(F.hash("file_name", "line_no"), lit(_NUM_SALT_BUCKETS))
    )
    return salted_df.join(replicated_dim_df.hint("merge"), [join_key, "salt"]).drop(
        "salt"
    )


def compute_watermark(timely_df: DataFrame) -> Column | None:
    """Return max(staged_at) - MAX_DELAY, or None for an empty batch. All subsequent timely readings are newer."""
    max_staged_at = timely_df.agg(F.max("staged_at")).first()[0]
    return (
        None if max_staged_at is None else timestamp_literal(max_staged_at - MAX_DELAY)
    )
