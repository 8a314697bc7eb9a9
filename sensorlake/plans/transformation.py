"""Transform pending sensor files into fact and dimension files in the transformed zone."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, lit, when

from sensorlake.model import FACTS, LOCATION, SENSOR, TIME, TableSpec
from sensorlake.operators import dimensions
from sensorlake.operators.digest import Digest, build_digest_rows
from sensorlake.operators.facts import has_measure
from sensorlake.operators.frames import filter_new_keys
from sensorlake.operators.sensor_files import ACCEPTED, validate_files
from sensorlake.runtime import materialize, pin, run_concurrently
from sensorlake.sources.lake import Lake
from sensorlake.sources.staging import RETIRED_PREFIX, WAITING_PREFIX, Batch
from sensorlake.sources.storage import temporary_folder
from sensorlake.sources.zone import Delivery


@contextmanager
def digested(lake: Lake, files: DataFrame) -> Iterator[Digest]:
    """Parse sensor files once and yield their digest, materialized in shared storage until the context exits."""
    with temporary_folder(lake.spark, "digest") as temp_dir:
        yield Digest(materialize(build_digest_rows(files, lake.measures), temp_dir))


def extract_first_records(files: DataFrame) -> DataFrame:
    """Return the first record of each accepted file, for jobs that need no readings and can skip the digest."""
    return pin(validate_files(files).filter(col("status") == ACCEPTED))


def quarantine_rejects(lake: Lake, digest: Digest, batch: Batch) -> None:
    """Quarantine a batch's rejected files and invalid readings, each with its rejection reason."""
    run_concurrently(
        lake.spark,
        lambda: lake.staging.refuse(digest.refused_files, batch),
        lambda: lake.quarantine.readings.record(digest.faulty_readings, batch.label),
    )


def resolve_new_locations(
    lake: Lake,
    records: DataFrame,
    known_locations: DataFrame,
    boundaries: DataFrame,
    batch_label: str,
) -> DataFrame:
    """Geocode new locations and return those with an address. The rest are quarantined and retried when next seen."""
    geocoded = pin(
        dimensions.geocode_new_locations(records, known_locations, boundaries)
    )
    lake.quarantine.unplaced_locations.record(
        geocoded.filter(~col("has_address")), batch_label
    )
    return geocoded.filter("has_address")


def write_measurements(lake: Lake, digest: Digest, batch_label: str) -> list[Delivery]:
    """Write each hourly mean to every fact table it has a measure for, plus one time dimension row per hour."""
    facts = {spec: digest.hourly.filter(has_measure(spec)) for spec in FACTS}
    return lake.zone.deliver(
        {TIME: dimensions.build_time_rows(digest.hourly), **facts}, batch_label
    )


def write_sensors(lake: Lake, records: DataFrame, batch_label: str) -> list[Delivery]:
    """Write sensors not yet in the warehouse or the transformed zone."""
    new_sensors = filter_new_keys(
        dimensions.build_sensor_rows(records),
        _get_known_ids(lake, SENSOR, batch_label),
        SENSOR.key,
    )
    return lake.zone.deliver({SENSOR: new_sensors}, batch_label)


def write_locations(
    lake: Lake, records: DataFrame, boundaries: DataFrame, batch_label: str
) -> list[Delivery]:
    """Write locations not yet in the warehouse or the transformed zone, enriched with address and time zone."""
    known_ids = _get_known_ids(lake, LOCATION, batch_label)
    return lake.zone.deliver(
        {
            LOCATION: resolve_new_locations(
                lake, records, known_ids, boundaries, batch_label
            )
        },
        batch_label,
    )


def transform_measurements(lake: Lake) -> list[Delivery]:
    """Run only the measurement step of `transform`. The files remain pending."""
    batch = lake.staging.next_batch()
    with digested(lake, lake.staging.files(batch)) as digest:
        deliveries, _ = run_concurrently(
            lake.spark,
            lambda: write_measurements(lake, digest, batch.label),
            lambda: quarantine_rejects(lake, digest, batch),
        )
    return deliveries


def transform_sensors(lake: Lake) -> list[Delivery]:
    """Run only the sensor step of `transform`. The files remain pending."""
    batch = lake.staging.next_batch()
    return write_sensors(
        lake, extract_first_records(lake.staging.files(batch)), batch.label
    )


def transform_locations(lake: Lake, boundaries: DataFrame) -> list[Delivery]:
    """Run only the location step of `transform`. The files remain pending."""
    batch = lake.staging.next_batch()
    return write_locations(
        lake, extract_first_records(lake.staging.files(batch)), boundaries, batch.label
    )


def transform(lake: Lake, boundaries: DataFrame) -> DataFrame:
    """Transform all pending files into fact and dimension files, mark them processed, and return each file's outcome.

    Every output carries the batch label. Until the final step marks the batch processed, a rerun reuses that label
    and overwrites any output from the interrupted run.
    """
    batch = lake.staging.next_batch()
    with digested(lake, lake.staging.files(batch)) as digest:
        run_concurrently(
            lake.spark,
            lambda: write_locations(
                lake, digest.accepted_files, boundaries, batch.label
            ),
            lambda: write_measurements(lake, digest, batch.label),
            lambda: write_sensors(lake, digest.accepted_files, batch.label),
            lambda: quarantine_rejects(lake, digest, batch),
            lambda: lake.file_outcomes.record(
                _build_file_outcomes(digest), batch.label
            ),
        )
    lake.staging.retire(batch)
    return lake.file_outcomes.read([batch.label]).drop("batch")


def _get_known_ids(lake: Lake, spec: TableSpec, batch_label: str) -> DataFrame:
    other_deliveries = [
        delivery for delivery in lake.zone.waiting() if delivery.batch != batch_label
    ]
    loaded_rows = lake.warehouse.tables[spec].read()
    pending_rows = lake.zone.read_rows(other_deliveries, spec)
    return loaded_rows.select(*spec.key).unionByName(pending_rows.select(*spec.key))


def _build_file_outcomes(digest: Digest) -> DataFrame:
    counts = digest.hourly.groupBy("file_name").agg(
        F.sum("reading_count").alias("kept_rows"),
        *(count_if(has_measure(spec)).alias(f"{spec.label}_rows") for spec in FACTS),
    )
    is_accepted = col("status") == ACCEPTED
    outcome_columns = {
        "object_key": concat(lit(WAITING_PREFIX), "file_name"),
        "outcome": when(is_accepted, "processed").otherwise("quarantined"),
        "new_key": when(is_accepted, concat(lit(RETIRED_PREFIX), "file_name")),
    }
    return (
        digest.verdicts.join(counts, "file_name", "left")
        .fillna(0, counts.columns[1:])
        .withColumns(outcome_columns)
    )
