"""Tests for table storage, the staging area and the transformed zone."""

import zlib
from datetime import datetime
from pathlib import Path

import pytest

from sensorlake.model import CONCENTRATION, LOCATION, TIME
from sensorlake.runtime import get_shared_folder
from sensorlake.sources import staging
from sensorlake.sources.files import HashedFiles
from sensorlake.sources.lake import Lake
from sensorlake.sources.storage import ConcurrentWriteError, Folder, temporary_folder
from sensorlake.sources.table import TIME_ID_DAY_PARTITION, Report, Table
from sensorlake.sources.warehouse import TablesExistError
from tests import examples
from tests.support import assert_same_rows, create_df

COLUMNS = {"time_id": "bigint", "note": "string"}
FIRST_DAY, SECOND_DAY = "2015-01-01", "2015-01-02"


def list_files_recursively(folder: Path) -> set[Path]:
    return {path for path in folder.rglob("*") if path.is_file()}


def read_single_files(staging_area: staging.StagingArea) -> dict[str, str]:
    return {
        path.name: path.read_bytes().decode()
        for path in Path(staging_area.path).glob("files/*/*/files/*/*")
    }


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark, str(tmp_path / "a table"), COLUMNS, TIME_ID_DAY_PARTITION, ["time_id"]
    )


def test_publish_text_is_atomic_and_never_overwrites(spark, tmp_path):
    folder = Folder(spark, str(tmp_path)) / "notes"
    folder.publish_text("a b", "ü")
    with pytest.raises(ConcurrentWriteError):
        folder.publish_text("a b", "other")
    assert folder.names() == ["a b"] and folder.read_text("a b") == "ü"


def test_replace_overrides_external_rows_per_day_partition(spark, table):
    table.borrow(create_df(spark, COLUMNS, [(0, "kept"), (24, "old")]))
    table.replace(create_df(spark, COLUMNS, [(25, "new")]), [SECOND_DAY])
    assert_same_rows(table.read().drop("day"), [(0, "kept"), (25, "new")])
    assert_same_rows(table.read([FIRST_DAY]).drop("day"), [(0, "kept")])
    assert table.read([]).count() == 0 and table.partitions() == {SECOND_DAY}


@pytest.mark.parametrize(
    "step",
    ["_incoming", f"_replaced/day={SECOND_DAY}", f"table/day={SECOND_DAY}", "_written"],
)
def test_interrupted_write_is_atomic_and_loses_no_files(
    spark, table, stopped_before, step
):
    old_rows = [(0, "old"), (24, "old"), (48, "kept")]
    new_rows = [(1, "new"), (25, "new"), (49, "added")]
    table.append(create_df(spark, COLUMNS, old_rows))
    files_before = {path.name for path in list_files_recursively(Path(table.path))}
    with stopped_before(step):
        table.replace(
            create_df(spark, COLUMNS, new_rows), [FIRST_DAY, SECOND_DAY], name="second"
        )
    is_committed = step != "_incoming"
    assert table.has_write("second") == is_committed
    assert_same_rows(
        spark.read.parquet(table.path).drop("day"),
        [*new_rows, old_rows[2]] if is_committed else old_rows,
    )
    assert files_before <= {
        path.name for path in list_files_recursively(Path(table.path))
    }
    unused_files = {
        path
        for folder in table.unused_folders()
        for path in Path(folder[5:]).rglob("*.parquet")
    }
    active_files = {
        path.name for path in set(Path(table.path).rglob("*.parquet")) - unused_files
    }
    assert active_files == {
        path.rpartition("/")[2] for path in table.read().inputFiles()
    }


def test_batch_replayed_after_compaction_is_not_duplicated(spark, tmp_path):
    report = Report(spark, str(tmp_path / "report"), COLUMNS)
    for index, batch_id in enumerate(["a/1", "b", "a/1"]):
        report.record(create_df(spark, COLUMNS, [(index, "note")]), batch_id)
        report.compact()
    assert_same_rows(report.read(), [(1, "note", "b"), (2, "note", "a/1")])


def test_temporary_folder_is_created_in_shared_folder_and_cleaned_up(spark):
    with temporary_folder(spark, "test") as folder:
        spark.range(1).write.parquet(folder)
        path = Path(folder.removeprefix("file:"))
        assert (
            path.parent
            == Path(spark.conf.get("spark.checkpoint.dir"))
            == Path(get_shared_folder(spark))
        )
    assert not path.exists()


def test_catalog_reflects_loads_and_recreating_schema_requires_replace(spark, lake):
    def count_rows(table_name: str) -> int:
        return spark.sql(f"SELECT count(*) FROM air.{table_name}").first()[0]

    spark.sql("CREATE DATABASE air")
    spark.sql("CREATE VIEW air.sensor AS SELECT 'not ours' AS owner")
    lake.warehouse.create(database="air")
    assert count_rows("dim_location") == count_rows("concentration") == 0
    warehouse = Lake(spark, lake.path).warehouse
    warehouse.insert_new(
        LOCATION, create_df(spark, LOCATION.columns, examples.LOCATION_ROWS)
    )
    for expected_count, time_id in enumerate((0, 1, 24), start=1):
        warehouse.insert_new(
            CONCENTRATION,
            create_df(spark, CONCENTRATION.columns, [(328, time_id, 10, 1.0, 1.0)]),
        )
        assert count_rows("concentration") == expected_count
    assert (
        count_rows("dim_location")
        == spark.newSession().table("air.location").count()
        == 2
    )
    single_day_df = spark.sql(
        f"SELECT time_id FROM air.fact_concentration WHERE day = '{SECOND_DAY}'"
    )
    assert single_day_df.collect() == [(24,)] and len(single_day_df.inputFiles()) == 1

    with pytest.raises(TablesExistError, match="dim_location"):
        warehouse.create(database="air")
    warehouse.create(replace=True, database="air")
    assert [
        count_rows(name) for name in ("dim_location", "fact_concentration", "sensor")
    ] == [0, 0, 1]


def test_replace_does_not_drop_table_not_owned_by_warehouse(spark, lake):
    spark.sql("CREATE DATABASE taken")
    spark.sql("CREATE TABLE taken.dim_time (id int) USING parquet")
    with pytest.raises(ValueError, match="other tables called dim_time"):
        lake.warehouse.create(replace=True, database="taken")


def test_staging_preserves_arbitrary_file_names_and_contents(spark, tmp_path):
    # Synthetic edge-case file names and contents.
    names = [
        "plain.csv",
        "plain.csv.gz",
        "_hidden",
        ".dot",
        "..",
        "a b:c?.csv",
        "ü%20.csv",
        "x" * 300,
        "a._COPYING_",
    ]
    contents = {**{name: f"\ufeff{name}\r\n\x00" for name in names}, "empty.csv": ""}
    staging_area = staging.StagingArea(spark, str(tmp_path / "staging area"))
    staging_area.deliver(examples.files(spark, contents))
    assert dict(staging_area.files().collect()) == contents
    assert read_single_files(staging_area) == {
        name: contents[name] for name in [*names[:2], "empty.csv"]
    }


def test_file_write_tasks_are_idempotent(spark, tmp_path):
    index_df = HashedFiles(f"file:{tmp_path}").write(examples.files(spark))
    assert (
        dict(index_df.collect())
        == dict(index_df.collect())
        == dict.fromkeys(examples.FILES)
    )
    assert {
        path.name: path.read_bytes().decode()
        for path in list_files_recursively(tmp_path)
    } == examples.FILES


def test_hashed_files_rejects_unsupported_filesystem():
    with pytest.raises(ValueError, match="ask for bundles"):
        HashedFiles("unknown://host/folder")


def test_externally_written_files_are_queued_like_delivered_files(
    spark, lake, stopped_before
):
    staging_area = lake.staging
    external_files = {"a.csv": "dropped", "odd name%20.csv": "ü", "empty.csv": ""}
    staging_area.deliver(
        examples.files(spark, {"a.csv": "delivered", "b.csv": "delivered"}), bundle=True
    )
    for name, text in {**external_files, ".unfinished": "half"}.items():
        Path(staging_area.path, "files/new", name).write_text(text, encoding="utf-8")
    Path(staging_area.path, "files/new/a folder").mkdir()
    with stopped_before("intake/index"):
        staging_area.next_batch()
    assert dict(staging_area.files().collect()) == {
        **external_files,
        "b.csv": "delivered",
    }
    staging_area.retire(staging_area.next_batch())
    assert (
        not staging_area.next_batch().deliveries
        and read_single_files(staging_area) == external_files
    )


def test_inbox_subfolders_are_listed_only_on_executors(lake, monkeypatch):
    staging_area = lake.staging
    external_files = {f"{index}.csv": str(index) for index in range(40)}
    for name, text in {**external_files, ".unfinished": "half"}.items():
        folder = Path(
            staging_area.path, f"files/new/{zlib.crc32(name.encode()) % 256:02x}"
        )
        folder.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)
    listed_on_driver = set()
    original_names = Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listed_on_driver.update(original_names(folder))
        or original_names(folder),
    )
    batch = staging_area.next_batch()
    assert dict(
        staging_area.files(batch).collect()
    ) == external_files and listed_on_driver.isdisjoint(external_files)
    staging_area.retire(batch)
    assert not staging_area.next_batch().deliveries


def test_staged_files_are_replaced_archived_and_requeued(spark, lake, stopped_before):
    staging_area = lake.staging
    staging_area.deliver(
        examples.files(spark, {"a": "retired", "b": "retired"}),
        bundle=True,
        retired=True,
    )
    staging_area.deliver(examples.files(spark, {"a": "first", "b": "first"}))
    staging_area.deliver(examples.files(spark, {"b": "second"}), bundle=True)
    batch = staging_area.next_batch()
    assert dict(staging_area.files(batch).collect()) == {"a": "first", "b": "second"}

    staging_area.deliver(
        examples.files(spark, {"a": "meanwhile", "c": "meanwhile"}), bundle=True
    )
    staging_area.refuse(
        create_df(spark, "file_name string, reason string", [("b", "no_data")]), batch
    )
    with stopped_before("files/processed"):
        staging_area.retire(batch)
    assert dict(staging_area.listing().collect()) == {
        "files/new/a": "meanwhile",
        "files/new/c": "meanwhile",
        "files/processed/a": "first",
        "files/processed/b": "retired",
    }
    staging_area.bundle_retired()
    staging_area.requeue()
    assert not read_single_files(staging_area)
    assert dict(staging_area.files().collect()) == {
        "a": "first",
        "b": "retired",
        "c": "meanwhile",
    }


def test_transformed_zone_csv_round_trip_is_lossless(spark, lake):
    texts = [
        "",
        None,
        " outer ",
        'a, "b"',
        "007",
        "Ž\U0001f32b",
        "None",
        "\\N",
        "back\\",
        '""',
        "#",
        "a\r\nb\n",
    ]
    locations = [
        (2**62 + n, 0.1 + 0.2, -1e-300, *[text] * 6) for n, text in enumerate(texts)
    ]
    hours = [(71810, datetime(2023, 3, 12, 2), 2023, 3, 6, True)]
    tables = {
        LOCATION: create_df(spark, LOCATION.columns, locations),
        TIME: create_df(spark, TIME.columns, hours),
    }
    deliveries = lake.zone.deliver(tables)
    assert (
        sorted(map(tuple, lake.zone.read_rows(deliveries, LOCATION).collect()))
        == locations
    )
    assert_same_rows(lake.zone.read_rows(deliveries, TIME), hours)
