import gzip

import pytest

from sensorlake import cli
from sensorlake.model import SENSOR
from tests import examples
from tests.support import assert_same_rows


def test_ingests_and_queries_files_end_to_end(spark, lake, tmp_path, capsys):
    (tmp_path / "mirror" / "day").mkdir(parents=True)
    for name, text in examples.FILES.items():
        (tmp_path / "mirror" / "day" / f"{name}.gz").write_bytes(
            gzip.compress(text.encode())
        )
    examples.boundaries(spark).write.parquet(str(tmp_path / "map"))

    cli.main(["create-schema", "--lake", lake.path])
    cli.main(["stage", str(tmp_path / "mirror"), "--lake", lake.path])
    cli.main(["load-star", "--lake", lake.path, "--boundaries", str(tmp_path / "map")])
    cli.main(["compact", "--lake", lake.path])
    assert_same_rows(examples.read_stored_facts(lake), examples.FACT_ROWS)

    query_args = [
        "query",
        "location_series",
        "--data",
        lake.path,
        "--set",
        "limit=1",
        "--set",
        "day=2023-04-08",
    ]
    cli.main([*query_args, "--output", str(tmp_path / "series")])
    assert [
        row.p_1 for row in spark.read.parquet(str(tmp_path / "series")).collect()
    ] == [15.0]

    statement = """SELECT location.country, max(time.timestamp) FROM concentration
        JOIN location USING (location_id) JOIN time USING (time_id) WHERE time.year = 2023 GROUP BY 1"""
    capsys.readouterr()
    cli.main(["sql", statement, "--data", lake.path])
    assert "|Germany|2023-04-08 01:00:00|" in capsys.readouterr().out
    cli.main(["unused-folders", "--lake", lake.path])
    unused_folders = [
        line.partition("/lake/")[2].partition("/")[0]
        for line in capsys.readouterr().out.splitlines()
    ]
    assert unused_folders == ["staging", *["warehouse"] * 5]


def test_externally_transformed_files_are_loaded_and_exported_once(
    loaded_lake, tmp_path
):
    csv_files = {
        "sensors/20.csv": "sensor_id,sensor_type,is_indoor\n20,NEW,True\n",
        "temperature/batch.csv": "sensor_id,temperature,location_id,time_id\n20,-7.5,328,72456\n20,1.0,328\n",
    }
    for path, text in csv_files.items():
        (tmp_path / "files" / path).parent.mkdir(parents=True)
        (tmp_path / "files" / path).write_text(text)
    cli.main(
        ["import-transformed", str(tmp_path / "files"), "--lake", loaded_lake.path]
    )
    cli.main(["load", "--lake", loaded_lake.path])
    new_fact = ("temperature", 328, 72456, 20, -7.5, None, None, None, None)
    assert_same_rows(
        examples.read_stored_facts(loaded_lake), [*examples.FACT_ROWS, new_fact]
    )
    malformed = loaded_lake.quarantine.malformed_rows.read().select("line", "fault")
    assert_same_rows(malformed, [("20,1.0,328", "field_count")])

    for _ in range(2):
        cli.main(["export-dimensions", "--lake", loaded_lake.path])
    exported = loaded_lake.zone.read_rows(loaded_lake.zone.waiting(), SENSOR)
    assert_same_rows(exported, [*examples.SENSOR_ROWS, (20, "NEW", True)])


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ("create-schema --lake {lake}", "only dropped on request"),
        ("restore anywhere --lake {lake}", "not empty"),
        (
            "extract --lake {lake} --archive file:///none --start-date 1.3.2022 --end-date 2022-03-02",
            "YYYY-MM-DD",
        ),
        ("query nothing --data {lake}", "no query called"),
        ("query loaded_hours --data {lake} --set year=1", "no parameter"),
    ],
)
def test_invalid_usage_exits_with_error_message(
    loaded_lake, capsys, arguments, message
):
    with pytest.raises(SystemExit):
        cli.main(arguments.format(lake=loaded_lake.path).split())
    assert message in capsys.readouterr().err


def test_queries_are_listed_with_their_parameters(capsys):
    cli.main(["queries"])
    assert 'locations_by_city(year=2023, country="Germany")' in capsys.readouterr().out
