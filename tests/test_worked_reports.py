"""Tests that compare reports on small warehouses against hand-calculated results."""

import hashlib
import math
from datetime import date, datetime, timedelta

import pytest

from sensorlake.analytics import faults, lags, network, series
from sensorlake.functions.clock import EPOCH
from sensorlake.model import CONCENTRATION
from sensorlake.models import humidity
from sensorlake.plans import exports
from sensorlake.runtime import settings
from sensorlake.sources.snapshot import Snapshot
from tests.support import assert_same_rows, write_snapshot

INDOOR = 9


@pytest.fixture
def star_of(spark, tmp_path):
    """Return a factory that builds a star schema from (location, hour, sensor, p_1) facts.

    Location 2 is in UTC+9, and location 3 is far from the other two.
    """

    def build(particles, climate=(), hours=range(72)):
        locations = [
            (1, 50.0, 8.0, "Here", None),
            (2, 52.0, 8.0, "Near", "Asia/Tokyo"),
            (3, 40.0, 8.0, "Far", None),
        ]
        tables = {
            "dim_sensor": [(id, "DUST", id == INDOOR) for id in (1, 2, 3, INDOOR)],
            "dim_location": [
                (*location, "Land", "", None, None, timezone)
                for *location, timezone in locations
            ],
            "dim_time": [{"time_id": hour, "ts": at(hour)} for hour in hours],
            "fact_concentration": [(*fact, None) for fact in particles],
            "fact_temperature": [(*fact, None) for fact in climate],
        }
        return Snapshot(spark, write_snapshot(tmp_path, **tables)).star

    return build


def at(hour: int) -> datetime:
    return EPOCH + timedelta(hours=hour)


def test_fingerprint(star_of):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    star = star_of([(1, 0, 2, 1.5), (1, 23, 2, -1e-7), (1, 24, 2, None)])
    day_1_hash_sum = int(sha256_hex("1|0|2|1500000|null")[:15], 16) + int(
        sha256_hex("1|23|2|-1|null")[:15], 16
    )
    day_2_hash_sum = int(sha256_hex("1|24|2|null|null")[:15], 16)
    expected = [
        (date(2015, 1, 1), 2, sha256_hex(f"2:{day_1_hash_sum}")),
        (date(2015, 1, 2), 1, sha256_hex(f"1:{day_2_hash_sum}")),
    ]
    assert_same_rows(exports.fingerprint_days(star, CONCENTRATION), expected)


def test_uptime_counts_only_loaded_hours(star_of):
    """Hour 4 is not loaded, so the gap between hours 2 and 7 counts as three hours. The gap between 7 and 9 is one."""
    particles = [
        (1, 1, 1, 5.0),
        (2, 1, 1, 5.0),
        (1, 2, 1, None),
        (1, 9, 1, 5.0),
        (1, 3, 2, 5.0),
        (1, 5, 2, 5.0),
    ]
    star = star_of(
        particles, climate=[(1, 7, 1, 20.0, 50.0)], hours=set(range(12)) - {4}
    )
    inactive_sensors = [(id, None, None, 0, 0, None, 0, 0) for id in (3, INDOOR)]
    expected = [
        (1, at(1), at(9), 4, 8, 0.5, 2, 3),
        (2, at(3), at(5), 2, 2, 1.0, 0, 0),
        *inactive_sensors,
    ]
    assert_same_rows(network.sensor_uptime(star), expected)


def test_exceedance_days_use_local_time_and_require_min_hours(star_of):
    """Location 1 has one day at the limit, one above it and one with too few hours.

    Location 2's only qualifying day starts at 15:00 UTC (local midnight).
    """
    location_1_facts = [(1, hour, 1, 50.0) for hour in range(18)] + [
        (1, hour, INDOOR, 900.0) for hour in range(18)
    ]
    location_1_facts += [
        (1, hour, sensor_id, 40.0 * sensor_id)
        for hour in range(24, 65)
        for sensor_id in (1, 2)
    ]
    location_2_facts = [(2, hour, 3, 70.0) for hour in range(14, 33)]
    exceedance_df = series.limit_exceedance_days(
        star_of(location_1_facts + location_2_facts), 50.0, 18
    )
    assert_same_rows(exceedance_df, [(1, 2015, 2, 1, 60.0), (2, 2015, 1, 1, 70.0)])


@pytest.mark.parametrize("sort_limit", [100, 3])
def test_gains_ignore_an_outlier_and_hours_with_too_few_sensors(star_of, sort_limit):
    """The values of (1 + reading) are 1, 2 and 6 times a shared baseline, so the median sensor is the reference."""
    facts = [
        (1, hour, id, (hour + 2.0) * gain - 1)
        for hour in range(4)
        for id, gain in ((1, 1), (2, 2), (3, 6))
    ]
    facts[-1] = (1, 3, 3, 999.0)
    star = star_of([*facts, (1, 9, 1, 500.0), (1, 9, 2, 0.0), (1, 9, INDOOR, 3.0)])
    assert_same_rows(
        faults.sensor_gains(star, 2, 3, sort_limit),
        [(1, 4, 0.5), (2, 4, 1.0), (3, 4, 3.0)],
    )


def test_calibration_iterations_do_not_shuffle_facts(spark, data_dir, executed_plans):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        faults.sensor_gains(Snapshot(spark, data_dir).star, 2, 3)
    iteration_plan = next(plan for plan in executed_plans() if "collect_list" in plan)
    exchanges = [
        node
        for node in iteration_plan.split("\n\n")
        if node.partition("\n")[0].endswith(") Exchange")
    ]
    assert exchanges and not any(
        column in node for node in exchanges for column in ("[y#", " y#", "buf#")
    )


def test_lead_lag_detects_delay_between_neighbouring_cities(star_of):
    levels = [1.0, 5.0, 2.0, 9.0, 4.0, 4.0]
    facts = [
        (id, 165 + hour + 2 * (id > 1), id, id * level)
        for id in (1, 2, 3)
        for hour, level in enumerate(levels)
    ]
    rows = lags.city_lead_lag(
        star_of(facts), radius_km=500, max_lag=3, min_hours=5
    ).collect()
    assert sorted(row[:6] for row in rows) == [
        (1, 2, lag, "Here", "Near", 5 + (lag == 2)) for lag in (1, 2, 3)
    ]
    assert {row.lag_hours: row.correlation > 0.999999 for row in rows} == {
        1: False,
        2: True,
        3: False,
    }


def test_correction_removes_fitted_humidity_effect(star_of):
    """Readings rise about 2% per humidity point, so hours above 50% humidity are corrected to the value at 50%."""
    climate = [(1, hour, 2, float(hour % 3), 30.0 + 10 * hour) for hour in range(6)]
    star = star_of(
        [(1, row[1], 1, math.expm1(1 + 0.02 * row[4])) for row in climate], climate
    )
    corrected_df = humidity.correct_for_humidity(star, 50.0, 5).select(
        "humidity", "corrected_p_1"
    )
    assert_same_rows(
        corrected_df,
        [(row[4], math.expm1(1 + 0.02 * min(row[4], 50))) for row in climate],
    )
