"""CSV exports of the warehouse for downstream systems."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from sensorlake.model import DIMENSIONS, FACTS, TableSpec
from sensorlake.operators.facts import compute_fingerprints, union_facts
from sensorlake.runtime import pin, run_concurrently
from sensorlake.sources.files import CSV_WRITE_OPTIONS
from sensorlake.sources.table import Partition, Table
from sensorlake.sources.zone import Delivery, TransformedZone
from sensorlake.star import StarSchema


def fingerprint_days(star: StarSchema, spec: TableSpec) -> DataFrame:
    """Return one row (day, row_count, fingerprint) per UTC day of a fact table."""
    return compute_fingerprints(_get_facts_with_known_hour(star, spec), spec, ["day"])


class FactExport:
    """CSV export of the fact tables, with one batch per table and UTC day, named by its content fingerprint."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        partition = Partition("batch_name", "string")
        self.tables = {
            spec: Table(
                spark,
                f"{path}/{spec.folder}",
                spec.columns,
                partition,
                spec.key,
                "csv",
                CSV_WRITE_OPTIONS,
            )
            for spec in FACTS
        }

    def write(self, star: StarSchema) -> None:
        """Sync the export with the fact tables, replacing the batches of changed days and skipping unchanged ones.
        Only complete batches are visible, so any CSV reader sees each row exactly once, even after a retry.
        """
        run_concurrently(
            self.spark, *(partial(self._write, star, spec) for spec in FACTS)
        )

    def read(self) -> DataFrame:
        """Return all exported rows with their `fact_table` and `batch_name`."""
        return union_facts(
            {spec: table.read() for spec, table in self.tables.items()}, ["batch_name"]
        )

    def _write(self, star: StarSchema, spec: TableSpec) -> None:
        table = self.tables[spec]
        batches = pin(
            fingerprint_days(star, spec).select(
                "day", col("fingerprint").alias("batch_name")
            )
        )
        exported = table.partitions()
        expected = set(table.partitions_of(batches))
        if exported != expected:
            # Safe to broadcast: one row per calendar day, regardless of table size.
            missing_batches = broadcast(
                batches.filter(col("batch_name").isin(sorted(expected - exported)))
            )
            table.replace(
                _get_facts_with_known_hour(star, spec).join(missing_batches, "day"),
                exported - expected,
            )


def export_dimensions(star: StarSchema, zone: TransformedZone) -> list[Delivery]:
    """Write dimension rows to the transformed zone, skipping those already there as `<id>.csv` or from an export."""
    pending_deliveries = zone.waiting()
    missing_rows = {}
    for spec in DIMENSIONS:
        exported_keys = zone.named_ids(spec).unionByName(
            zone.read_rows(pending_deliveries, spec).select(*spec.key)
        )
        missing_rows[spec] = star[spec].join(exported_keys, list(spec.key), "left_anti")
    return zone.deliver(missing_rows)


def _get_facts_with_known_hour(star: StarSchema, spec: TableSpec) -> DataFrame:
    return star[spec].join(star.hours.select("time_id"), "time_id", "left_semi")
