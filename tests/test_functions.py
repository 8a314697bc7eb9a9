from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit, unix_micros

from sensorlake.functions import bits, clock, parsing, sphere, text
from sensorlake.runtime import settings
from tests.support import create_df


def apply(spark, column_fn, data_type, values):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", column_fn(col("value"))).collect())


# The invalid input strings are synthetic test data.
PARSER_CASES = {
    parsing.parse_integer: {
        "7": 7,
        " +7 ": 7,
        "-007": -7,
        "9" * 18: 10**18 - 1,
        **dict.fromkeys(["", "7.0", "1e3", "9" * 19, "\t7", "7\n", "١٢", None]),
    },
    parsing.parse_number: {
        "+7": 7.0,
        "4.": 4.0,
        "-.5": -0.5,
        " 1.25E1 ": 12.5,
        "1e308": 1e308,
        **dict.fromkeys(
            [
                "",
                ".",
                "-",
                "nan",
                "inf",
                "1d",
                "1f",
                "1,5",
                "1.2.3",
                "0x10",
                "1e",
                "1e999",
                "-1e999",
            ]
        ),
    },
    parsing.parse_date: {
        "2020-02-29": date(2020, 2, 29),
        **dict.fromkeys(
            ["2021-02-29", "2022-13-45", "2022-3-1", "2022-03-01x", "0000-01-01"]
        ),
    },
    parsing.parse_time: {
        "2023-04-08T00:05:00": datetime(2023, 4, 8, 0, 5),
        "2023-03-12 02:30:00Z": datetime(2023, 3, 12, 2, 30),
        "2023-04-08T02:01:02.25+02:00": datetime(2023, 4, 8, 0, 1, 2, 250_000),
        "2023-04-08T23:45:00-00:30": datetime(2023, 4, 9, 0, 15),
        **dict.fromkeys(
            [
                "2023-04-08",
                "2023-02-30T00:00:00",
                "2023-04-08T24:00:00",
                "2023-04-08T00:00:60",
            ]
        ),
        **dict.fromkeys(
            ["2023-04-08T00:00:00.1234567", "2023-04-08T00:00:00+0200", "unknown", ""]
        ),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parse", PARSER_CASES)
def test_strict_parsing(spark, parse, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply(spark, parse, "string", PARSER_CASES[parse]) == PARSER_CASES[parse]


def test_hour_key_floors_and_converts_back_to_hour_start(spark):
    hour_keys = {
        datetime(2023, 4, 8, 0, 59, 59): 72456,
        datetime(2014, 12, 31, 23, 30): -1,
        datetime(2015, 1, 1): 0,
    }
    assert apply(spark, clock.hour_key, "timestamp_ntz", hour_keys) == hour_keys
    hour_starts = {key: ts.replace(minute=0, second=0) for ts, key in hour_keys.items()}
    assert apply(spark, clock.hour_start, "bigint", hour_starts) == hour_starts
    assert apply(spark, clock.day_of_hour, "bigint", hour_starts) == {
        key: ts.date() for key, ts in hour_starts.items()
    }
    assert [clock.ceil_time_id(ts) for ts in hour_keys] == [72457, 0, 0]


def test_instants_round_trip_across_session_timezone_dst_transitions(spark):
    timestamps = [
        datetime(2023, 3, 12, 2, 30, 0, 1),
        datetime(2023, 11, 5, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    micros = apply(
        spark, lambda ts: unix_micros(clock.as_instant(ts)), "timestamp_ntz", timestamps
    )
    assert micros == {
        ts: (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        for ts in timestamps
    }
    round_tripped = apply(
        spark,
        lambda ts: clock.from_instant(clock.as_instant(ts)),
        "timestamp_ntz",
        timestamps,
    )
    assert round_tripped == dict(zip(timestamps, timestamps))


def test_local_time_observes_daylight_saving(spark):
    expected = {
        datetime(2023, 3, 26, 0): datetime(2023, 3, 26, 1),
        datetime(2023, 3, 26, 1): datetime(2023, 3, 26, 3),
    }
    assert (
        apply(
            spark,
            lambda ts: clock.local_time(ts, lit("Europe/Berlin")),
            "timestamp_ntz",
            expected,
        )
        == expected
    )


def test_line_splitting_strips_one_trailing_carriage_return_and_skips_empty_lines(
    spark,
):
    lines = {
        "": [],
        "h": [],
        "h\r\n\r\na\r\n\nb\r": ["a", "b"],
        "\na": ["a"],
        "h\n\r\r\n \n": ["\r", " "],
    }
    assert apply(spark, text.data_lines, "string", lines) == lines
    headers = {"": "", "h\r": "h", "h\r\r\na": "h\r", "\na": ""}
    assert apply(spark, text.header_line, "string", headers) == headers


def test_splits_quoted_fields(spark):
    fields = {
        "a,,b,": ["a", "", "b", ""],
        '"a, b",c': ["a, b", "c"],
        '"say ""hi""","",': ['say "hi"', "", ""],
        'Old "Port",x': ['Old "Port"', "x"],
        '"open,x': ['"open', "x"],
    }
    assert apply(spark, text.split_quoted, "string", fields) == fields


def test_distance_across_antimeridian(spark):
    distance = sphere.distance_m(*map(lit, (0.0, 179.5, 0.0, -179.5)))
    assert spark.range(1).select(distance).first()[0] == pytest.approx(
        111_194.93, abs=0.01
    )


def test_bitmap_blocks_report_min_max_and_gap_lengths(spark):
    values = [-65, -64, -1, 2, 2, 3, 7, 9, 64, 2**40]
    df = create_df(spark, "n bigint", [(value,) for value in values])
    blocks_df = df.groupBy(bits.block("n")).agg(bits.collect("n").alias("word"))
    actual = blocks_df.select(
        bits.lowest("word"), bits.highest("word"), bits.gap_lengths("word")
    ).collect()
    assert sorted(actual) == [
        (-65, -65, []),
        (-64, -1, [62]),
        (2, 9, [1, 3]),
        (64, 64, []),
        (2**40, 2**40, []),
    ]
