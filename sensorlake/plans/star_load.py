"""Direct load from staged sensor files into all five star schema tables, with no intermediate CSV."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from sensorlake.analytics.integrity import validate_keys
from sensorlake.functions.clock import day_of_hour, utc_now
from sensorlake.model import LOCATION, SENSOR, TIME
from sensorlake.operators import dimensions
from sensorlake.operators.digest import Digest
from sensorlake.operators.facts import route_to_fact_tables, with_orphan_reason
from sensorlake.plans import extraction
from sensorlake.plans.loading import insert_facts
from sensorlake.plans.transformation import (
    digested,
    resolve_new_locations,
    quarantine_rejects,
)
from sensorlake.runtime import materialize, pin, run_concurrently
from sensorlake.sources.archive import Archive
from sensorlake.sources.lake import Lake
from sensorlake.sources.staging import Batch
from sensorlake.sources.storage import temporary_folder


def store_dimensions(
    lake: Lake, digest: Digest, boundaries: DataFrame, batch: Batch
) -> None:
    """Insert a batch's new sensor, location and time rows, and quarantine its rejected files and readings."""
    warehouse = lake.warehouse
    known_locations = lake.warehouse.star().locations
    records = digest.accepted_files
    run_concurrently(
        lake.spark,
        lambda: warehouse.insert_new(
            LOCATION,
            resolve_new_locations(
                lake, records, known_locations, boundaries, batch.label
            ),
        ),
        lambda: warehouse.insert_new(SENSOR, dimensions.build_sensor_rows(records)),
        lambda: warehouse.insert_new(TIME, dimensions.build_time_rows(digest.hourly)),
        lambda: quarantine_rejects(lake, digest, batch),
    )


def check_foreign_keys(lake: Lake, facts: DataFrame) -> DataFrame:
    """Add a `reason` column for orphan facts. The time key is not checked because the same batch just inserted it."""
    star = lake.warehouse.star()
    return with_orphan_reason(facts, {SENSOR: star.sensors, LOCATION: star.locations})


def load_waiting_files(lake: Lake, boundaries: DataFrame) -> DataFrame:
    """Load all pending files and mark them processed. Return `offered` and `orphans` row counts per table and day.

    The five tables cannot be updated atomically. Dimensions are written first to preserve referential integrity, and
    files are marked processed last, so a rerun after a failure picks them up again and inserts only the missing rows.
    """
    batch = lake.staging.next_batch()
    with digested(lake, lake.staging.files(batch)) as digest, temporary_folder(
        lake.spark, "facts"
    ) as temp_dir:
        store_dimensions(lake, digest, boundaries, batch)
        facts = materialize(
            check_foreign_keys(
                lake, route_to_fact_tables(digest.hourly.drop("reading_count"))
            ),
            temp_dir,
        )
        is_orphan = col("reason").isNotNull()
        counts = facts.groupBy(
            "fact_table", day_of_hour(col("time_id")).alias("day")
        ).agg(count("*").alias("offered"), count_if(is_orphan).alias("orphans"))
        *_, counts = run_concurrently(
            lake.spark,
            partial(
                insert_facts, lake.warehouse, facts.filter(~is_orphan), ["file_name"]
            ),
            partial(
                lake.quarantine.orphan_facts.record,
                facts.filter(is_orphan),
                batch.label,
            ),
            partial(pin, counts),
        )
    lake.staging.retire(batch)
    return counts


def run(
    lake: Lake,
    archive: Archive,
    boundaries: DataFrame,
    start_date: str,
    end_date: str,
    bundle: bool = False,
) -> DataFrame:
    """Run the full pipeline: extract the days from `start_date` to `end_date`, then load all pending files."""
    extraction.extract(
        lake, archive, extraction.DateRange.parse(start_date, end_date), bundle
    )
    return load_waiting_files(lake, boundaries)


def replay_retired_files(lake: Lake, boundaries: DataFrame) -> DataFrame:
    """Reload all processed files, inserting missing keys and leaving existing rows unchanged.

    Return the input row count (`offered`) per fact table and day, split into `orphans`, `added` and `ignored`.
    """
    start_time = utc_now()
    lake.staging.requeue()
    load_counts = load_waiting_files(lake, boundaries)
    added_counts = (
        lake.warehouse.facts_added_since(start_time)
        .groupBy("fact_table", "day")
        .agg(count("*").alias("added"))
    )
    counts = load_counts.join(added_counts, ["fact_table", "day"], "left").fillna(0)
    return counts.withColumn("ignored", col("offered") - col("orphans") - col("added"))


def rebuild(lake: Lake, boundaries: DataFrame, replace: bool = False) -> None:
    """Create empty tables, load all staged files (processed and pending), and validate the table keys."""
    lake.warehouse.create(replace, database=None)
    lake.staging.requeue()
    load_waiting_files(lake, boundaries)
    validate_keys(lake.warehouse.star())
