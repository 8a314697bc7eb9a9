"""Compare the distributed sequence and group operators with single-process reference implementations."""

import random
import statistics
from datetime import datetime, timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col

from sensorlake.operators import sequences
from sensorlake.operators.alerts import AlertRule, find_alerts
from sensorlake.operators.quantiles import GroupMedian, exact_quantiles
from tests.support import assert_same_rows, create_df

WIDTHS = [timedelta(minutes=10), timedelta(hours=6)]


def make_sensor_series(
    choices: list, seed: int = 0
) -> dict[int, list[tuple[datetime, float]]]:
    """Generate per-sensor series of 1 to 400 readings that start before the epoch, with gaps and repeated values."""
    rng, series = random.Random(seed), {}
    for sensor_id, length in enumerate([1, 2, 7, 11, *[400] * 6]):
        ts, value, series[sensor_id] = datetime(2014, 12, 31, 20), choices[0], []
        for _ in range(length):
            ts += timedelta(
                minutes=rng.choice(
                    [1, 1, 2, 2, 3, 5, 10, 30, 30.5, rng.choice([4, 700])]
                )
            )
            value = (
                rng.choice(choices)
                if rng.random() < (0.1, 0.7)[sensor_id % 2]
                else value
            )
            series[sensor_id].append((ts, value))
    return series


def series_to_df(spark, series):
    rows = [
        (sensor_id, ts, value)
        for sensor_id, readings in series.items()
        for ts, value in readings
    ]
    return create_df(spark, "sensor_id bigint, ts timestamp_ntz, p_1 double", rows)


@pytest.mark.parametrize("width", WIDTHS)
def test_run_detection_matches_reference(spark, width):
    series = make_sensor_series([1.0, 2.0, 3.0])
    runs = []
    for sensor_id, readings in series.items():
        groups = [
            list(group)
            for _, group in groupby(readings, key=lambda reading: reading[1])
        ]
        for run_no, (group, next_group) in enumerate(
            zip(groups, [*groups[1:], [(None,)]]), start=1
        ):
            runs.append(
                (
                    sensor_id,
                    run_no,
                    group[0][1],
                    group[0][0],
                    group[-1][0],
                    len(group),
                    next_group[0][0],
                )
            )
    df = series_to_df(spark, series)
    min_duration = timedelta(minutes=30)
    assert_same_rows(sequences.find_all_runs(df, ["sensor_id"], "p_1", width), runs)
    long_runs = [
        (id, value, first_ts, last_ts, n)
        for id, _, value, first_ts, last_ts, n, _ in runs
        if n >= 6 and last_ts - first_ts >= min_duration
    ]
    assert_same_rows(
        sequences.find_long_runs(df, ["sensor_id"], "p_1", 6, min_duration, width),
        long_runs,
    )


@pytest.mark.parametrize("width", WIDTHS)
def test_centred_window_values_match_reference(spark, width):
    series = make_sensor_series([float(n) for n in range(100)])
    expected = [
        (
            sensor_id,
            *readings[index],
            [value for _, value in readings[index - 5 : index + 6]],
        )
        for sensor_id, readings in series.items()
        for index in range(5, len(readings) - 5)
    ]
    assert_same_rows(
        sequences.with_centred_window_values(
            series_to_df(spark, series), ["sensor_id"], "p_1", 5, width
        ),
        expected,
    )


def test_as_of_join_matches_reference(spark):
    series = make_sensor_series([None, None, 1.0, 2.0])
    tolerance = timedelta(minutes=30)
    expected = []
    for sensor_id, readings in series.items():
        for ts, _ in readings:
            matches = [
                (value, right_ts)
                for right_ts, value in readings
                if value is not None and ts - tolerance <= right_ts <= ts
            ]
            expected += [
                (sensor_id, ts, *(matches[-1] if matches else (None, None)))
            ] * 2
    df = series_to_df(spark, series)
    joined_df = sequences.as_of_join(
        df.union(df).drop("p_1"), df.dropna(), ["sensor_id"], "p_1", tolerance
    )
    assert_same_rows(joined_df, expected)


@pytest.mark.parametrize(
    ("width", "streak"),
    [(WIDTHS[0], 3), (WIDTHS[1], 3), (WIDTHS[0], 5), (WIDTHS[1], 1)],
)
def test_alerts_match_reference_state_machine(spark, width, streak):
    series = make_sensor_series([60.0, 10.0, 35.0, 40.0, 50.0, 51.0, 70.0, 80.0, 90.0])
    expected = []
    for sensor_id, readings in series.items():
        consecutive_highs, open_alert = 0, None
        for ts, value in readings:
            consecutive_highs = consecutive_highs + 1 if value > 50 else 0
            if open_alert and value <= 35:
                open_alert[2], open_alert = ts, None
            elif open_alert:
                open_alert[3] = max(open_alert[3], value)
            elif consecutive_highs == streak:
                expected.append(open_alert := [sensor_id, ts, None, value])
    assert_same_rows(
        find_alerts(series_to_df(spark, series), AlertRule(streak=streak), width),
        expected,
    )


@pytest.fixture(scope="module")
def groups() -> dict[str, list[float]]:
    rng = random.Random(4)
    return {
        "single": [7.0],
        "pair": [1.0, 2.0],
        "ties": [5.0] * 300 + [0.0, 9.0],
        "signed": [rng.gauss(0, 100) for _ in range(501)],
        "narrow": [20 + rng.random() * 1e-11 for _ in range(400)] + [20.01],
    }


def test_quantiles_are_exact_regardless_of_value_distribution(spark, groups):
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    probabilities = {"lowest": 0.0, "median": 0.5, "high": 0.98, "highest": 1.0}
    quantiles_df = exact_quantiles(
        create_df(spark, "name string, x double", rows),
        ["name"],
        "x",
        probabilities,
        sort_limit=10,
    )
    assert {name: stats for name, *stats in quantiles_df.collect()} == {
        name: pytest.approx(
            [len(values), *np.quantile(values, list(probabilities.values()))],
            rel=1e-15,
            abs=0,
        )
        for name, values in groups.items()
    }


@pytest.mark.parametrize("sort_limit", [100, 1000])
def test_group_medians_match_reference_above_and_below_sort_limit(
    spark, groups, sort_limit
):
    df = create_df(
        spark,
        "name string, x double",
        [(name, value) for name, values in groups.items() for value in values],
    )
    medians_df = GroupMedian(df, ["name"], sort_limit).add(df, col("x"), "median")
    expected = [
        (name, x, len(values), statistics.median(values))
        for name, values in groups.items()
        for x in values
    ]
    assert_same_rows(medians_df.select("name", "x", "group_size", "median"), expected)
