"""The transformed zone, which holds warehouse rows as CSV files between the transform and load steps.

    <batch>/<folder>/*.csv               files written by this library
    <batch>/folder=<folder>/*.parquet    imported files, bundled with their original object keys

The zone contains only pending data, with each row stored once, so other systems can read it directly. Each directory
is staged in the sibling `<zone>_store` and renamed into the zone when complete. Once loaded or replaced, it is
archived back to the store.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, substring_index, when

from sensorlake.functions.text import file_name, parent_name
from sensorlake.model import FACTS, TABLES, TableSpec, to_ddl
from sensorlake.operators.frames import create_empty_df, union_by_name
from sensorlake.operators.table_files import get_column_mapping
from sensorlake.runtime import repartition_small_scan, run_concurrently
from sensorlake.sources.files import CSV_WRITE_OPTIONS, read_csv, read_text_files
from sensorlake.sources.storage import Folder, make_timestamped_name

_FILE_COLUMNS = {"object_key": "string", "csv_text": "string"}
_BUNDLE, _OTHER = "folder=", "other"


@dataclass(frozen=True)
class Delivery:
    """The directory holding one table's files for one batch."""

    root: str
    batch: str
    entry: str

    @property
    def uri(self) -> str:
        return f"{self.root}/{self.batch}/{self.entry}"

    @property
    def is_bundled(self) -> bool:
        return self.entry.startswith(_BUNDLE)


def filter_deliveries(
    deliveries: Sequence[Delivery], specs: Sequence[TableSpec]
) -> list[Delivery]:
    """Return the deliveries that belong to any of the given tables."""
    return [
        delivery
        for delivery in deliveries
        if delivery.entry.removeprefix(_BUNDLE) in {spec.folder for spec in specs}
    ]


class TransformedZone:
    """Batches pending load. Batch names sort in arrival order, so a lower object key means an earlier file."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._root = Folder(spark, path)
        self._store = Folder(spark, f"{path}_store")

    def waiting(self) -> list[Delivery]:
        """Return the deliveries pending load, oldest first."""
        return filter_deliveries(_list_deliveries(self._root), TABLES)

    def unloadable(self) -> list[Delivery]:
        """Return the deliveries that belong to none of the five warehouse tables."""
        return [
            delivery
            for delivery in _list_deliveries(self._root)
            if not filter_deliveries([delivery], TABLES)
        ]

    def deliver(
        self, tables: Mapping[TableSpec, DataFrame], batch: str | None = None
    ) -> list[Delivery]:
        """Write each table's rows as CSV. A retry with the same `batch` replaces the earlier attempt.

        Facts also include their source `file_name`. Rows with the same key are written to one file, sorted by
        `file_name`, so the loader's keep-first deduplication selects the same row as a direct load.
        """
        batch = batch or make_timestamped_name()

        def write_table(spec: TableSpec, df: DataFrame) -> Delivery:
            sort_columns = [*spec.key, "file_name"] if spec in FACTS else spec.key
            staging_dir = self._attempt()
            csv_columns = (
                col(name).alias(header_name)
                for header_name, name in _get_csv_layout(spec).items()
            )
            sorted_df = (
                df.repartition(*spec.key)
                .sortWithinPartitions(*sort_columns)
                .select(*csv_columns)
            )
            sorted_df.write.options(**CSV_WRITE_OPTIONS).csv(staging_dir.uri)
            if (target := self._root / batch / spec.folder).exists():
                target.move_to(self._store / "replaced" / make_timestamped_name())
            staging_dir.move_to(target)
            return Delivery(self._root.uri, batch, spec.folder)

        return run_concurrently(
            self.spark, *(partial(write_table, spec, df) for spec, df in tables.items())
        )

    def import_files(self, files_df: DataFrame, batch: str | None = None) -> None:
        """Import files (object_key, csv_text) once per `batch`. Files outside the table directories are never loaded."""
        loaded_dir = self._store / "loaded"
        if batch is None or not any(
            root.has(batch)
            for root in (self._root, *(loaded_dir / n for n in loaded_dir.names()))
        ):
            source_folder = parent_name(col("object_key"))
            staging_dir = self._attempt()
            target_folder = when(
                source_folder.isin([spec.folder for spec in TABLES]), source_folder
            ).otherwise(_OTHER)
            partitioned_df = files_df.select(
                *_FILE_COLUMNS, target_folder.alias("folder")
            ).hint("rebalance", "folder")
            partitioned_df.write.partitionBy("folder").parquet(staging_dir.uri)
            if staging_dir.names():
                staging_dir.move_to(self._root / (batch or make_timestamped_name()))

    def files(self, deliveries: Sequence[Delivery]) -> DataFrame:
        """Read the deliveries' files as (object_key, csv_text), plus the `path` of each file or its Parquet bundle."""
        dfs = [create_empty_df(self.spark, {**_FILE_COLUMNS, "path": "string"})]
        if bundle_uris := [
            delivery.uri for delivery in deliveries if delivery.is_bundled
        ]:
            bundled_df = self.spark.read.schema(to_ddl(_FILE_COLUMNS)).parquet(
                *bundle_uris
            )
            path = expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")
            dfs.append(
                repartition_small_scan(
                    bundled_df.withColumn("path", path), "object_key"
                )
            )
        if csv_uris := [
            delivery.uri for delivery in deliveries if not delivery.is_bundled
        ]:
            object_key = substring_index("path", "/", -3)
            dfs.append(
                read_text_files(self.spark, csv_uris).withColumn(
                    "object_key", object_key
                )
            )
        return union_by_name(dfs)

    def read_rows(self, deliveries: Sequence[Delivery], spec: TableSpec) -> DataFrame:
        """Read back one table's rows exactly as they were passed to `deliver`."""
        layout = _get_csv_layout(spec)
        column_types = {**spec.columns, "file_name": "string"}
        csv_schema = {
            header_name: column_types[name] for header_name, name in layout.items()
        }
        csv_uris = [
            delivery.uri
            for delivery in filter_deliveries(deliveries, [spec])
            if not delivery.is_bundled
        ]
        df = (
            read_csv(self.spark, csv_uris, csv_schema)
            if csv_uris
            else create_empty_df(self.spark, csv_schema)
        )
        return df.toDF(*layout.values()).select(
            *(name for name in column_types if name in layout.values())
        )

    def named_ids(self, spec: TableSpec) -> DataFrame:
        """Return the dimension IDs that have a pending `<id>.csv` file, regardless of its contents."""
        files_df = self.files(filter_deliveries(self.waiting(), [spec]))
        name = file_name(col("object_key"))
        parsed_id = substring_index(name, ".", 1).try_cast("bigint")
        return files_df.filter(
            name == concat(parsed_id.cast("string"), lit(".csv"))
        ).select(parsed_id.alias(spec.key[0]))

    def clear(self, deliveries: Sequence[Delivery]) -> None:
        """Archive loaded deliveries. A batch directory is moved along with its last delivery."""
        for delivery in deliveries:
            source = self._root / delivery.batch
            target = self._store / "loaded" / make_timestamped_name() / delivery.batch
            if source.names() != [delivery.entry]:
                source = source / delivery.entry
                target = target / delivery.entry
            source.move_to(target)

    def begin_review(self) -> tuple[str, list[Delivery]]:
        """Start or resume a review, returning its name and the loaded deliveries not yet reviewed.

        The result stays the same until `end_review` is called, so an interrupted review can be retried.
        """
        reviews_dir = self._store / "reviewed"
        loaded_dir = self._store / "loaded"
        name = next(
            (
                name
                for name in reviews_dir.names()[-1:]
                if not reviews_dir.has(f"{name}/_done")
            ),
            None,
        )
        if name is None:
            name = make_timestamped_name()
            loaded_dir.make()
            loaded_dir.move_to(reviews_dir / name)
        return name, [
            delivery
            for archive in (reviews_dir / name).names()
            for delivery in _list_deliveries(reviews_dir / name / archive)
        ]

    def end_review(self, name: str) -> None:
        (self._store / "reviewed" / name).publish_text("_done", "")

    def unused_folders(self) -> list[str]:
        """List directories of replaced data and abandoned writes. They are safe to delete while no job is running."""
        return (self._store / "attempts").uris() + (self._store / "replaced").uris()

    def _attempt(self) -> Folder:
        return self._store / "attempts" / make_timestamped_name()


def _list_deliveries(root: Folder) -> list[Delivery]:
    return [
        Delivery(root.uri, batch, entry)
        for batch in root.names()
        for entry in (root / batch).names()
    ]


def _get_csv_layout(spec: TableSpec) -> dict[str, str]:
    """Map CSV headers to column names, appending the columns needed for a lossless round trip. Loads ignore those."""
    column_mapping = get_column_mapping(spec)
    all_columns = [*spec.columns, "file_name"] if spec in FACTS else spec.columns
    return {
        **column_mapping,
        **{name: name for name in all_columns if name not in column_mapping.values()},
    }
