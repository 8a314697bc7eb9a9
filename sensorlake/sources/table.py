"""File-based tables in Spark's standard partition layout, directly usable by any reader or catalog.

Spark's overwrite mode deletes the old files before the new ones are in place. To avoid that, each write is staged in a
hidden directory and then committed by moving it into the table, and the replaced files are archived. If a job stops
mid-commit, the next access to the table completes the commit.
"""

from __future__ import annotations

import hashlib
import json
import threading
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sensorlake.functions.clock import day_number, day_of_hour, is_hour_in_days
from sensorlake.model import to_ddl
from sensorlake.operators.frames import conform_to_schema, create_empty_df
from sensorlake.sources.storage import Folder, make_timestamped_name

# Spark's directory name placeholder for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partition:
    """A partition column, with an optional expression to derive it from other columns."""

    name: str
    kind: str
    derive: Callable[[], Column] | None = None

    def add_to(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.name, self.derive()) if self.derive else df


TIME_ID_DAY_PARTITION = Partition("day", "date", lambda: day_of_hour(col("time_id")))


def make_day_partition(timestamp_col: str) -> Partition:
    """Return a partition spec for the UTC date of a timestamp column."""
    return Partition("day", "date", lambda: col(timestamp_col).cast("date"))


class Table:
    """A single-writer table with a declared schema. Partition values are passed as strings.

    A write can be tagged with a `name`, such as a streaming batch ID, so `has_write` can check whether it committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        partition: Partition | None = None,
        sort_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        on_change: Callable[[], None] = lambda: None,
    ):
        self.spark = spark
        self.path = path
        self.partition = partition
        self.columns = {
            **columns,
            **({partition.name: partition.kind} if partition else {}),
        }
        self._sort_by = [partition.name, *sort_by] if partition else list(sort_by)
        self._format = file_format
        self._options = dict(options or {})
        self._on_change = on_change
        self._borrowed: DataFrame | None = None
        self._lock = threading.Lock()

    @cached_property
    def folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @property
    def exists(self) -> bool:
        return self._borrowed is not None or self.folder.exists()

    def borrow(self, df: DataFrame) -> None:
        """Include `df` in this instance's reads, for a dry run. The table must be partitioned by day of time_id."""
        self._borrowed = self._conformed(df)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table. If `partitions` is given, all other partitions are pruned before file listing."""
        names = self._entries(partitions)
        df = self._load(
            self.path, names if partitions is not None or not names else [""]
        )
        if self._borrowed is None:
            return df
        return df.unionByName(
            self._borrowed
            if partitions is None
            else self._borrowed.filter(_build_day_filter(partitions))
        )

    def partitions(self) -> set[str]:
        """Return the partition values that have a directory."""
        return set(map(_value, self._entries()))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of `df`. Only one row per partition is collected."""
        values_df = self.partition.add_to(df).select(self.partition.name).distinct()
        string_values_df = values_df.select(
            col(self.partition.name).cast("string")
        ).fillna(_NULL_PARTITION)
        return sorted(row[0] for row in string_values_df.collect())

    def signatures(self) -> dict[str, str]:
        """Return a hash of each partition's file names, which changes on every write to that partition."""
        listings = {
            _value(name): (self.folder / name).names() for name in self._entries()
        }
        return {
            value: hashlib.sha256(" ".join(files).encode()).hexdigest()
            for value, files in listings.items()
        }

    def has_write(self, name: str) -> bool:
        return self._settled().has(f"_written/{name}")

    def unused_folders(self) -> list[str]:
        """List directories of replaced data and abandoned writes. They are safe to delete while no job is running."""
        commits_dir = self._settled() / "_written"
        replaced_dirs = (
            commits_dir / name / "_replaced" for name in commits_dir.names()
        )
        return (self.folder / "_attempts").uris() + [
            folder.uri for folder in replaced_dirs if folder.exists()
        ]

    def append(self, df: DataFrame, name: str | None = None) -> None:
        self._move_in(self._write(self._balanced(df)), [], name)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        name: str | None = None,
    ) -> None:
        """Overwrite the table, or only the given partitions, with `df` and archive the replaced files."""
        self._move_in(self._write(self._balanced(df)), partitions, name)

    def clear(self) -> None:
        """Truncate the table and archive its files."""
        self._move_in(
            self.folder / "_attempts" / make_timestamped_name(),
            None,
            make_timestamped_name(),
        )

    def compact(self, partitions: Collection[str] | None = None) -> None:
        """Compact the table, or the given partitions, into a few files with non-overlapping sort key ranges."""
        df = self.read(partitions)
        staging_dir = self._write(
            df.repartitionByRange(*self._sort_by)
            if self._sort_by
            else self._balanced(df)
        )
        count_before = df.count()
        count_after = self._load(staging_dir.uri, staging_dir.names()).count()
        if count_before != count_after:
            raise RuntimeError(
                f"Compacting {self.path} turned {count_before} rows into {count_after}; the table is unchanged."
            )
        self._move_in(staging_dir, partitions, None)

    def _conformed(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(
            self.partition.add_to(df) if self.partition else df, self.columns
        )

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` for even file sizes: AQE coalesces small partitions and splits large ones."""
        column = self.partition.name if self.partition else next(iter(self.columns))
        return self._conformed(df).hint("rebalance", column)

    def _load(self, root: str, names: Sequence[str]) -> DataFrame:
        if not names:
            return create_empty_df(self.spark, self.columns)
        reader = (
            self.spark.read.format(self._format)
            .schema(to_ddl(self.columns))
            .options(**self._options, basePath=root)
        )
        return reader.load([f"{root}/{name}" for name in names]).select(*self.columns)

    def _write(self, df: DataFrame) -> Folder:
        staging_dir = self.folder / "_attempts" / make_timestamped_name()
        sorted_df = df.sortWithinPartitions(*self._sort_by) if self._sort_by else df
        sorted_df.write.save(
            staging_dir.uri,
            self._format,
            None,
            self.partition and self.partition.name,
            **self._options,
        )
        return staging_dir

    def _entries(self, partitions: Collection[str] | None = None) -> list[str]:
        return [
            name
            for name in self._settled().names()
            if partitions is None or _value(name) in partitions
        ]

    def _move_in(
        self,
        staging_dir: Folder,
        replaced_partitions: Collection[str] | None,
        name: str | None,
    ) -> None:
        if (replaced_entries := self._entries(replaced_partitions)) or name:
            staging_dir.publish_text(
                "_moves", json.dumps({"name": name, "replaced": replaced_entries})
            )
        staging_dir.move_to(self.folder / "_incoming")
        if self._borrowed is not None:
            self._borrowed = (
                None
                if replaced_partitions is None
                else self._borrowed.filter(~_build_day_filter(replaced_partitions))
            )
        self._settled()

    def _settled(self) -> Folder:
        """Complete any pending commit and return the table's root directory."""
        root = self.folder
        incoming = self.folder / "_incoming"
        with self._lock:
            if not incoming.exists():
                return root
            manifest = (
                json.loads(incoming.read_text("_moves"))
                if incoming.has("_moves")
                else {}
            )
            for name in sorted(
                set(manifest.get("replaced", ()))
                - set((incoming / "_replaced").names())
            ):
                (root / name).move_to(incoming / "_replaced" / name)
            for name in incoming.names():
                for path in (
                    [f"{name}/{file}" for file in (incoming / name).names()]
                    if root.has(name)
                    else [name]
                ):
                    (incoming / path).move_to(root / path)
            self._on_change()
            incoming.move_to(
                root / "_written" / (manifest.get("name") or make_timestamped_name())
            )
        return root


class Report(Table):
    """A table of per-batch job results, such as rejected records, partitioned by `batch`."""

    def __init__(self, spark: SparkSession, path: str, columns: Mapping[str, str]):
        super().__init__(spark, path, columns, Partition("batch", "string"))

    def record(self, df: DataFrame, batch: str) -> None:
        """Write a batch's rows, overwriting those from any earlier attempt."""
        self.replace(df.withColumn("batch", lit(batch)), [batch])


def _value(folder_name: str) -> str:
    return unquote(folder_name.partition("=")[2])


def _build_day_filter(days: Collection[str]) -> Column:
    return is_hour_in_days(
        col("time_id"), [day_number(day) for day in days if day != _NULL_PARTITION]
    )
