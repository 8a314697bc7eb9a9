"""Tests for stuck-value detection on synthetic data containing duplicate and invalid readings."""

from datetime import datetime, timedelta

import pytest

from sensorlake.analytics.faults import stuck_runs
from sensorlake.model import RAW_READING_SCHEMA
from tests.support import assert_same_rows, create_df

START = datetime(2023, 3, 8, 23)
STEP = timedelta(minutes=10)
HOUR = timedelta(hours=1)


def make_reading(sensor_id: int | None, steps: float, **overrides) -> dict:
    ingest_metadata = {"staged_at": START, "file_name": "b", "line_no": 5}
    return {
        **ingest_metadata,
        "sensor_id": sensor_id,
        "location_id": 1,
        "ts": START + steps * STEP,
        **overrides,
    }


def make_edge_case_readings() -> list[dict]:
    """Build readings for two sensors stuck across midnight and a third whose run is broken by an earlier-ingested value."""
    stuck_readings = [
        make_reading(id, step, p1=("7", "7.00")[step % 2], p2=str(step))
        for id in (1, 2, 3)
        for step in range(13)
    ]
    later_arrivals = [
        {"staged_at": START + HOUR, "file_name": "a"},
        {"file_name": "c", "line_no": 1},
        {"line_no": 6},
    ]
    invalid_overrides = [
        {"location_id": None},
        {"ts": None},
        {"p2": ""},
        {"humidity": "junk"},
        {"p1": None},
    ]
    return [
        *stuck_readings,
        *[stuck_readings[0]] * 30,
        *(
            make_reading(id, 6, p1="8") | arrival
            for id in (1, 2)
            for arrival in later_arrivals
        ),
        *(
            make_reading(id, 6.5, p1="8") | override
            for id in (1, 2)
            for override in invalid_overrides
        ),
        *(make_reading(None, step / 4, p1="7") for step in range(50)),
        make_reading(3, 6, p1="8", line_no=4),
    ]


EXPECTED_EDGE_CASE_RUNS = [
    (id, "p_1", START, START + 12 * STEP, 13, 7.0) for id in (1, 2)
]


def test_uses_first_valid_reading_per_timestamp(spark):
    assert_same_rows(
        stuck_runs(
            create_df(spark, RAW_READING_SCHEMA, make_edge_case_readings()), 12, HOUR
        ),
        EXPECTED_EDGE_CASE_RUNS,
    )
    assert_same_rows(stuck_runs(create_df(spark, RAW_READING_SCHEMA, []), 12, HOUR), [])


@pytest.mark.parametrize("crowd, row_limit", [(20, 100), (20, 0), (0, 100)])
def test_skew_handling_does_not_change_runs(spark, monkeypatch, crowd, row_limit):
    monkeypatch.setattr("sensorlake.runtime.BROADCAST_ROW_LIMIT", row_limit)
    assert_same_rows(
        stuck_runs(
            create_df(spark, RAW_READING_SCHEMA, make_edge_case_readings()),
            12,
            HOUR,
            crowd,
        ),
        EXPECTED_EDGE_CASE_RUNS,
    )


def test_readings_are_shuffled_once(spark, executed_stages):
    rows = [
        make_reading(id, step / 50, p1="7", p2=str(step))
        for id in range(4)
        for step in range(500)
    ]
    assert (
        len(stuck_runs(create_df(spark, RAW_READING_SCHEMA, rows), 12, HOUR).collect())
        == 4
    )
    assert sum(stage.shuffleWriteRecords() for stage in executed_stages()) < 1.1 * len(
        rows
    )


def test_skewed_readings_are_deduplicated_before_shuffle(spark, executed_stages):
    rows = [
        *(make_reading(id, step, p1="7") for id in (1, 2) for step in range(13)),
        *[make_reading(1, 0, p1="7")] * 2000,
    ]
    assert (
        len(
            stuck_runs(
                create_df(spark, RAW_READING_SCHEMA, rows), 12, HOUR, crowd=1000
            ).collect()
        )
        == 2
    )
    assert sum(stage.shuffleWriteRecords() for stage in executed_stages()) < 1000
