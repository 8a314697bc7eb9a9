"""Test that all warehouse load paths produce the same tables, recover from interruptions and are idempotent."""

import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from hashlib import sha256
from pathlib import Path

import pytest

from sensorlake.analytics import integrity
from sensorlake.model import CONCENTRATION, TEMPERATURE
from sensorlake.plans import exports, star_load
from sensorlake.queries import files as file_queries
from sensorlake.queries import loads, sql
from sensorlake.runtime import settings
from sensorlake.sources.files import HashedFiles
from sensorlake.sources.snapshot import Snapshot
from sensorlake.streaming.ingest import FileIngest
from tests import examples
from tests.examples import FACT_ROWS, HOUR_ROWS, make_dust_csv, read_stored_facts
from tests.support import assert_same_rows, connect_duckdb, create_df, write_snapshot

PARTICLE_HEADER = "sensor_id,location_id,time_id,P1"


def count_csv_rows(root, folder_glob: str) -> int:
    """Count the CSV data rows in the matching folders by reading the files directly, as an external reader would."""
    return sum(
        len(path.read_text().splitlines()[1:])
        for path in Path(root).glob(f"{folder_glob}/*.csv")
    )


def import_files(lake, csv_files: dict[str, str]) -> None:
    lake.zone.import_files(
        create_df(lake.spark, "object_key string, csv_text string", csv_files.items())
    )


def assert_example_is_loaded(lake):
    star = lake.warehouse.star()
    quarantine = lake.quarantine
    assert_same_rows(read_stored_facts(lake), FACT_ROWS)
    assert_same_rows(star.sensors, examples.SENSOR_ROWS)
    assert_same_rows(star.locations, examples.LOCATION_ROWS)
    assert_same_rows(star.hours, examples.HOUR_ROWS)
    assert_same_rows(
        lake.staging.refused.read().select("reason"), [("missing_columns",)] * 2
    )
    expected_errors = [
        ("out_of_range", "1000.5"),
        ("not_a_number", "unavailable"),
        ("out_of_range", "79999"),
    ]
    assert_same_rows(
        quarantine.readings.read().select("reason", "bad_value"), expected_errors
    )
    assert_same_rows(
        quarantine.unplaced_locations.read().select("location_id"), [(330,)]
    )
    assert_same_rows(
        quarantine.orphan_facts.read().select("sensor_id", "reason"),
        [(13, "no_location")],
    )
    assert not lake.staging.next_batch().deliveries and not lake.zone.waiting()


def test_direct_load_recovers_from_interruptions(spark, lake, stopped_before):
    lake.staging.deliver(examples.files(spark))
    boundaries_df = examples.boundaries(spark)
    with stopped_before("dim_location"):
        star_load.load_waiting_files(lake, boundaries_df)
    assert read_stored_facts(lake).count() == 0
    for step in ("fact_temperature", "/loads/"):
        with stopped_before(step):
            star_load.load_waiting_files(lake, boundaries_df)
    star_load.load_waiting_files(lake, boundaries_df)
    assert_example_is_loaded(lake)
    assert star_load.load_waiting_files(lake, boundaries_df).count() == 0
    assert_example_is_loaded(lake)


def test_replay_backfills_missing_facts_without_overwriting(spark, loaded_lake):
    csv_files = {
        "b.csv": make_dust_csv(
            10, 328, ("2023-04-08T00:00:00", 99), ("2023-04-08T09:00:00", 2)
        ),
        "a.csv": make_dust_csv(10, 328, ("2023-04-08T09:30:00", 1)),
    }
    loaded_lake.staging.deliver(
        examples.files(spark, csv_files), bundle=True, retired=True
    )
    day = date(2023, 4, 8)
    assert_same_rows(
        star_load.replay_retired_files(loaded_lake, examples.boundaries(spark)),
        [("concentration", day, 3, 0, 1, 2)],
    )
    assert_same_rows(
        star_load.replay_retired_files(loaded_lake, examples.boundaries(spark)),
        [("concentration", day, 3, 0, 0, 3)],
    )
    inserted_row = ("concentration", 328, 72465, 10, None, None, None, 1.0, None)
    assert_same_rows(read_stored_facts(loaded_lake), [*FACT_ROWS, inserted_row])


def test_stream_handles_late_arriving_location_across_restarts(
    spark, lake, stopped_before
):
    boundaries_df = examples.boundaries(spark)
    reading_ts = "2014-12-31T23:30:00"
    lake.staging.deliver(
        examples.files(
            spark,
            {"a.csv": make_dust_csv(1, 7, (reading_ts, 1), point="0;0"), "b.csv": ""},
        )
    )
    with stopped_before("waiting_facts"):
        FileIngest(lake, boundaries_df).ingest()
    pending_df = FileIngest(lake, boundaries_df).ingest()
    assert_same_rows(
        pending_df.select("file_name", "reason"), [("a.csv", "no_location")]
    )

    lake.staging.deliver(
        examples.files(spark, {"c.csv": make_dust_csv(1, 7, (reading_ts, 2))}),
        bundle=True,
    )
    assert FileIngest(lake, boundaries_df).ingest().count() == 0
    assert_same_rows(
        read_stored_facts(lake),
        [("concentration", 7, -1, 1, None, None, None, 1.0, None)],
    )
    assert_same_rows(lake.staging.refused.read().select("file_name"), [("b.csv",)])

    assert lake.staging.files().count() == 0
    paths_before = set(Path(lake.path, "warehouse").rglob("*"))
    FileIngest(lake, boundaries_df).ingest()
    assert set(Path(lake.path, "warehouse").rglob("*")) == paths_before


@pytest.mark.parametrize(("files_per_batch", "batches"), [(1, 3), (2, 2), (3, 1)])
def test_stream_loads_in_file_name_order_for_any_batch_size(
    spark, lake, files_per_batch, batches
):
    def make_readings(value: int, *hours: int) -> list[tuple[str, int]]:
        return [(f"2015-01-01T0{hour}:00:00", value) for hour in hours]

    csv_files = {
        "c.csv": make_dust_csv(1, 7, *make_readings(3, 0, 1, 2)),
        "b.csv": make_dust_csv(1, 7, *make_readings(2, 0, 1)),
    }
    lake.staging.deliver(
        examples.files(
            spark,
            {
                **csv_files,
                "a.csv": make_dust_csv(1, 7, *make_readings(1, 0), point="0;0"),
            },
        )
    )
    FileIngest(lake, examples.boundaries(spark)).ingest(files_per_batch)
    assert_same_rows(
        read_stored_facts(lake).select("time_id", "p_1"), [(0, 1.0), (1, 2.0), (2, 3.0)]
    )
    assert (
        len(list(Path(lake.path).glob("ingest/checkpoints/load/commits/[0-9]*")))
        == batches
    )


def test_running_stream_clears_rejected_file_without_shadowing_processed_file(
    spark, lake, stopped_before
):
    valid_csv = make_dust_csv(1, 7, ("2015-01-01T00:00:00", 1))
    boundaries_df = examples.boundaries(spark)
    lake.staging.deliver(
        examples.files(spark, {"a.csv": valid_csv}), bundle=True, retired=True
    )
    with stopped_before("files/new"):
        lake.staging.deliver(examples.files(spark, {"unfinished.csv": valid_csv}))
    landing_dir = Path(lake.staging.path, "files/new")
    landing_dir.mkdir(exist_ok=True)
    with ThreadPoolExecutor() as pool:
        ingest_future = pool.submit(
            FileIngest(lake, boundaries_df).ingest, every="1 second"
        )

        def wait_until(condition) -> None:
            deadline = time.monotonic() + 180
            while not (
                condition() or ingest_future.done() or time.monotonic() > deadline
            ):
                time.sleep(0.2)

        wait_until(lambda: spark.streams.active)
        (landing_dir / ".draft").write_text(examples.BASE_HEADER)
        (landing_dir / ".draft").rename(landing_dir / "a.csv")
        wait_until(Path(lake.path, "ingest/checkpoints/load/commits/0").exists)
        for query in spark.streams.active:
            query.stop()
        ingest_future.result()
    assert read_stored_facts(lake).count() == 0
    assert dict(lake.staging.listing().collect()) == {
        "files/processed/a.csv": valid_csv
    }
    star_load.rebuild(lake, boundaries_df, replace=True)
    assert read_stored_facts(lake).count() == 1


def test_key_validation_detects_duplicate_and_orphan_rows(spark, loaded_lake):
    invalid_df = create_df(
        spark,
        CONCENTRATION.columns,
        [(328, 72456, 10, 1.0, 1.0), (328, 5, 10, 1.0, 1.0)],
    )
    loaded_lake.warehouse.tables[CONCENTRATION].append(invalid_df)
    with pytest.raises(
        integrity.IntegrityError,
        match="^fact_concentration: 1 repeated, 1 orphan rows$",
    ):
        integrity.validate_keys(loaded_lake.warehouse.star())


def test_export_rewrites_only_changed_days(
    spark, loaded_lake, tmp_path, stopped_before
):
    export = exports.FactExport(spark, str(tmp_path / "export"))
    warehouse = loaded_lake.warehouse
    with stopped_before("export/temperature"):
        export.write(warehouse.star())
    export.write(warehouse.star())
    assert_same_rows(export.read().drop("batch_name"), FACT_ROWS)
    temperature_signatures = export.tables[TEMPERATURE].signatures()
    warehouse.insert_new(
        CONCENTRATION,
        create_df(spark, CONCENTRATION.columns, [(328, 72459, 10, None, 1 / 3)]),
    )
    export.write(warehouse.star())
    assert_same_rows(export.read().drop("batch_name"), read_stored_facts(loaded_lake))
    assert export.tables[TEMPERATURE].signatures() == temperature_signatures
    assert count_csv_rows(tmp_path / "export", "*/*") == len(FACT_ROWS) + 1


def test_fingerprint_days_hashes_each_fact_once(spark, loaded_lake, capsys):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        exports.fingerprint_days(loaded_lake.warehouse.star(), CONCENTRATION).explain(
            "codegen"
        )
    # The generated code should contain one hash call for rows and one for daily totals.
    assert capsys.readouterr().out.count("sha256Hex(") == 2


def test_export_preserves_nulls_and_duplicates_and_excludes_unknown_hours(
    spark, tmp_path
):
    expected_rows = [
        (328, 72456, 10, -0.5, None),
        (328, 72456, 10, -0.5, None),
        (None, 72457, None, None, None),
    ]
    facts = [*expected_rows, (328, 72458, 10, 1.0, 1.0), (328, None, 10, 1.0, 1.0)]
    snapshot_dir = write_snapshot(
        tmp_path / "snapshot", dim_time=HOUR_ROWS, fact_concentration=facts
    )
    export = exports.FactExport(spark, str(tmp_path / "export"))
    export.write(Snapshot(spark, snapshot_dir).star)
    serialized_rows = [
        b"328|72456|10|-500000|null",
        b"328|72456|10|-500000|null",
        b"72457|null|null",
    ]
    batch_name = sha256(
        b"3:%d" % sum(int(sha256(row).hexdigest()[:15], 16) for row in serialized_rows)
    ).hexdigest()
    assert_same_rows(
        export.read().select(*CONCENTRATION.columns, "batch_name"),
        [(*row, batch_name) for row in expected_rows],
    )


def test_load_pushes_time_filter_down_to_fact_scans(spark, data_dir, executed_plans):
    loads.load_star(spark, data_dir)
    plans = executed_plans()
    scans = [
        node
        for plan in plans
        for node in plan.split("\n\n")
        if re.search(r"/fact_\w+\.parquet", node)
    ]
    assert len(scans) >= 2 and all(
        re.search(r"PushedFilters: .*GreaterThanOrEqual\(time_id", scan)
        for scan in scans
    )
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(plans)
    )


def test_audit_does_not_broadcast_incoming_rows(spark, tmp_path, executed_plans):
    rows = "10,328,72456,9\n13,328,72456,1\n13,328,72456,2"
    files = [("1/concentration/a.csv", f"{PARTICLE_HEADER}\n{rows}")]
    audit_df = loads.audit_fact_load(
        spark, write_snapshot(tmp_path, **examples.WAREHOUSE, transformed_files=files)
    )
    assert_same_rows(
        audit_df.select("line_no", "reason"), [(1, "stored_key"), (3, "repeated_key")]
    )
    broadcasts = re.findall(r"\) BroadcastExchange\nInput.*", "".join(executed_plans()))
    assert broadcasts and not any(
        "line_no" in columns or "first" in columns for columns in broadcasts
    )


@pytest.fixture
def large_files_in_small_batches(spark, tmp_path, monkeypatch) -> str:
    """Write a snapshot of 48 pending 200 kB files and patch staging to fail if an Arrow batch exceeds 1.5 MB."""
    original_write = HashedFiles.write

    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 1_500_000:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    def checked_write(self, files_df):
        return original_write(
            self, files_df.coalesce(1).mapInArrow(check_batch_sizes, files_df.schema)
        )

    monkeypatch.setattr(HashedFiles, "write", checked_write)
    # The padding is synthetic test data.
    text = f"{examples.BASE_HEADER};P1;note\n1;DUST;7;50.125;8.625;2023-04-08T00:10:00;4;{'x' * 200_000}"
    files = [{"object_key": f"files/new/{i}.csv", "csv_text": text} for i in range(48)]
    return write_snapshot(tmp_path, staged_files=files)


def test_transforms_measurements_from_files_staged_in_small_batches(
    spark, large_files_in_small_batches
):
    means_df = file_queries.transform_measurements(spark, large_files_in_small_batches)
    assert_same_rows(
        means_df.select("file_name", "p_1"), [(f"{i}.csv", 4.0) for i in range(48)]
    )


def test_files_staged_in_small_batches_all_move_to_processed(
    spark, large_files_in_small_batches
):
    outcomes_df = file_queries.transform_and_retire_files(
        spark, large_files_in_small_batches
    )
    assert_same_rows(
        outcomes_df.select("new_key", "kept_rows"),
        [(f"files/processed/{i}.csv", 1) for i in range(48)],
    )
