"""Tests for parsing listing pages, sensor files, raw readings and transformed files. Malformed input is synthetic."""

from dataclasses import replace
from datetime import date, datetime

from sensorlake.model import LOCATION, MEASURES, RAW_READING_SCHEMA, SENSOR, TIME
from sensorlake.operators import cleaning, facts, links, sensor_files, table_files
from sensorlake.operators.digest import Digest, build_digest_rows
from sensorlake.runtime import pin
from tests import examples
from tests.examples import BASE_HEADER
from tests.support import assert_same_rows, create_df

NOON = datetime(2023, 4, 8, 12)


def test_extracts_only_quoted_anchor_hrefs(spark):
    html = """<link href="css"><abbr href="no"><a name="top"><a href=bare><a data-href="no">
        <A class="x" HREF = 'one'><a\nhref="it's &amp; two "><a title="a > b href='no'" download href="">
        <a href="first" href="second">"""
    pages_df = create_df(spark, "page int, html string", [(1, html), (2, None)])
    expected = [(1, 1, "one"), (1, 2, "it's &amp; two "), (1, 3, ""), (1, 4, "first")]
    assert_same_rows(links.extract_links(pages_df), expected)


def test_extracts_href_from_very_long_tag(spark):
    html = "<a " + 'x="1" ' * 20_000 + 'href="end">'
    assert (
        links.extract_links(create_df(spark, "html string", [(html,)])).first().href
        == "end"
    )


def test_day_folders_require_exact_valid_date_path(spark):
    hrefs = [
        "2022-03-01/",
        "2022-03-01/",
        "2022-13-45/",
        "2022-03-02",
        "2022-03-03/x",
        "../",
    ]
    html = "".join(f'<a href="{href}">' for href in hrefs)
    pages_df = create_df(
        spark, "folder string, html string", [("", html), ("2022/", html)]
    )
    day = date(2022, 3, 1)
    assert_same_rows(
        links.extract_day_folders(pages_df),
        [("2022-03-01/", day, 2), ("2022/2022-03-01/", day, 2)],
    )


def test_file_validation_statuses(spark):
    csv_files = {
        "empty": "",
        "wrong case": BASE_HEADER.replace("lat", "LAT").replace(
            "sensor_id", "\ufeffsensor_id"
        ),
        "header only": f"{BASE_HEADER}\r\n\r\n",
        "blank lat": f"{BASE_HEADER}\n1;A;2;;4;x\n1;A;2;3;4;x",
        "reordered": "lon;lat;timestamp;location;sensor_id;lat;sensor_type\n\n400;3;never;2;1",
    }
    null_metadata = (None,) * 5
    assert_same_rows(
        sensor_files.validate_files(examples.files(spark, csv_files)),
        [
            (
                "empty",
                "missing_columns",
                BASE_HEADER.replace(";", ","),
                0,
                *null_metadata,
            ),
            ("wrong case", "missing_columns", "sensor_id,lat", 0, *null_metadata),
            ("header only", "no_data", "", 0, *null_metadata),
            ("blank lat", "bad_first_row", "", 2, *null_metadata),
            ("reordered", "accepted", "", 1, 1, "", 2, 3.0, 400.0),
        ],
    )


def test_parses_each_file_using_its_own_header(spark):
    csv_files = {
        "a": f"{BASE_HEADER};P1;P2;P1\n1;A;2;3;4;2023-04-08T12:00:00;5;6;7;surplus\n\n1;A;x",
        "b": f"temperature;{BASE_HEADER}\n-5000;1;B;2;3;4;2023-04-08 12:00:00",
        "c": "sensor_id,sensor_type\n1,C",
    }
    assert_same_rows(
        sensor_files.read_rows(examples.files(spark, csv_files)),
        [
            ("a", 1, 1, "A", 2, 3.0, 4.0, NOON, None, None, None, 5.0, 6.0, "P1,P2"),
            ("a", 2, 1, "A", *(None,) * 9, "P1,P2"),
            (
                "b",
                1,
                1,
                "B",
                2,
                3.0,
                4.0,
                NOON,
                -5000.0,
                None,
                None,
                None,
                None,
                "temperature",
            ),
        ],
    )


def test_digest_aggregates_or_rejects_every_line(spark):
    row_template = "1;A;{};3;4;2023-04-08T12:00:00"
    csv_files = {
        "blank measure": f"{BASE_HEADER};P1;humidity\n{row_template.format(2)};5;",
        "no measure": f"{BASE_HEADER};noise\n{row_template.format(2)};5",
        "moves": f"{BASE_HEADER};P1;temperature\n{row_template.format(2)};5;-1\n{BASE_HEADER};P1;temperature\n{row_template.format(9)};7;-2",
        "long": "\n".join(
            [
                f"{BASE_HEADER};P1",
                *(f"{row_template.format(2)};{n % 2}" for n in range(50_000)),
            ]
        ),
    }
    digest = Digest(pin(build_digest_rows(examples.files(spark, csv_files))))
    assert_same_rows(
        digest.hourly.select(
            "file_name", "location_id", "reading_count", "p_1", "temperature"
        ),
        [
            ("no measure", 2, 1, None, None),
            ("moves", 2, 1, 5.0, -1.0),
            ("moves", 9, 1, 7.0, -2.0),
            ("long", 2, 50_000, 0.5, None),
        ],
    )
    assert_same_rows(
        digest.faulty_readings.drop("line"),
        [
            ("blank measure", 1, "not_a_number", "humidity", ""),
            ("moves", 2, "missing_key", "sensor_id", None),
        ],
    )
    routed_df = (
        facts.route_to_fact_tables(digest.hourly)
        .filter("location_id = 9")
        .select("fact_table", "p_1", "temperature")
    )
    assert_same_rows(
        routed_df, [("concentration", 7.0, None), ("temperature", None, -2.0)]
    )


def test_cleaning_keeps_valid_readings_and_reports_first_error_for_invalid_ones(spark):
    cases = [
        {},
        {
            "temperature": "-60",
            "humidity": "100",
            "pressure": "8e4",
            "p1": "0",
            "p2": "1000",
        },
        {"location_id": None, "ts": None, "p1": "junk"},
        {"temperature": "99", "p2": ""},
        {"humidity": "1e999"},
        {"humidity": "50", "pressure": "79999.9", "p1": "-1e-30"},
    ]
    rows = [
        {"line_no": n, "sensor_id": 1, "location_id": 2, "ts": NOON, **case}
        for n, case in enumerate(cases)
    ]
    raw_df = create_df(spark, RAW_READING_SCHEMA, rows + rows[:1])
    assert_same_rows(
        cleaning.clean_readings(raw_df).select("line_no", "pressure"),
        [(0, None), (0, None), (1, 80_000.0)],
    )
    assert_same_rows(
        cleaning.faulty_readings(raw_df).select(
            "line_no", "p1", *cleaning.ERROR_COLUMNS
        ),
        [
            (2, "junk", "missing_key", "location_id", None),
            (3, None, "not_a_number", "p2", ""),
            (4, None, "not_a_number", "humidity", "1e999"),
            (5, "-1e-30", "out_of_range", "pressure", "79999.9"),
        ],
    )
    lenient_measures = [replace(measure, low=-100.0) for measure in MEASURES]
    assert cleaning.clean_readings(raw_df, lenient_measures).count() == 4


def test_transformed_rows_are_cast_or_flagged_as_invalid(spark):
    csv_files = {
        "b/sensors/1.csv": "is_indoor,sensor_id\nTRUE,1\n yes,2\ntrue,x\ntrue",
        "b/locations/1.csv": 'location_id,latitude,longitude,city,zipcode,state\n1,2,3,"A, B",None,None\n2,2,3,A, B,,',
        "b/time/1.csv": "time_id,year,month,day_of_week,timestamp\n1,2023,4,5,2023-04-08 12:00:00\n2,99999,4,5,x",
        "b/temperature/x.csv": "time_id,P1,temperature,sensor_id,location_id\n1,5,-70,2,3\n1,5,nan,2,3\n1.0,5,1,2,3",
        "b/scratch/1.csv": "sensor_id\n1",
    }
    files_df = create_df(spark, "object_key string, csv_text string", csv_files.items())

    def parse_dimension(spec, *columns):
        return table_files.parse_dimension_rows(files_df, spec).select(
            "line_no", "fault", *columns
        )

    expected_sensors = [
        (1, None, "", True),
        (2, None, "", False),
        (3, "sensor_id", "", True),
        (4, "field_count", "", True),
    ]
    assert_same_rows(
        parse_dimension(SENSOR, "sensor_type", "is_indoor"), expected_sensors
    )
    expected_locations = [
        (1, None, "A, B", None, "None"),
        (2, "field_count", "A", " B", ""),
    ]
    assert_same_rows(
        parse_dimension(LOCATION, "city", "zipcode", "state"), expected_locations
    )
    assert_same_rows(
        parse_dimension(TIME, "ts", "isweekend"),
        [(1, None, NOON, True), (2, "cal_year", None, True)],
    )
    assert_same_rows(
        table_files.fact_rows(files_df).select(
            "line_no", "fault", "temperature", "p_1"
        ),
        [(1, None, -70.0, None), (2, None, None, None), (3, "time_id", 1.0, None)],
    )
