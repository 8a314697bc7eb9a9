"""Tests for reports on edge-case data, approximation error bounds and predicate pushdown."""

import random
from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta

import pytest

from sensorlake.analytics import lookups
from sensorlake.analytics.lookups import FactFilter
from sensorlake.functions.clock import EPOCH, ceil_time_id
from sensorlake.queries import catalog, readings, reports, sql
from sensorlake.sources.snapshot import Snapshot
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    write_snapshot,
)


@pytest.fixture(scope="module")
def edge_cases(spark, tmp_path_factory) -> str:
    """Write a snapshot with poles, the antimeridian, negative IDs, unusual UTC offsets, DST and year boundaries, gaps and nulls."""
    rng = random.Random(6)
    points = [
        (90.0, 0.0),
        (-89.9, 10.0),
        (-0.5, -0.5),
        (50.125, 8.625),
        (50.125, 8.625),
        (50.13, 8.63),
        (50.1, 8.6),
    ]
    points += [(-17.0, 179.9), (-17.0, -179.9), (-17.0, 180.0), (-16.0, -180.0)]
    timezones = [
        None,
        "Europe/Berlin",
        "Asia/Kathmandu",
        "Pacific/Kiritimati",
        "America/St_Johns",
    ]
    locations = [
        (
            id,
            *point,
            ("A", "A", "a ", "")[id % 4],
            ("X", "X", "")[id % 3],
            "",
            None,
            None,
            timezones[id % 5],
        )
        for id, point in enumerate(points, start=-3)
    ]
    start_time_ids = (
        ceil_time_id(datetime(2022, 12, 31)),
        ceil_time_id(datetime(2023, 3, 25)),
    )
    hours = {
        start + n: EPOCH + timedelta(hours=start + n)
        for start in start_time_ids
        for n in range(60)
        if n != 30
    }
    fact_keys = [
        (location_id, time_id, sensor_id)
        for sensor_id in range(-4, 26)
        for location_id in {
            sensor_id % 11 - 3,
            rng.choice([sensor_id % 11 - 3] * 5 + [0]),
        }
        for time_id in hours
        if rng.random() < 0.8
    ]
    return write_snapshot(
        tmp_path_factory.mktemp("edges"),
        dim_sensor=[(id, ("", "T")[id % 2], id % 7 == 0) for id in range(-4, 28)],
        dim_location=locations,
        dim_time=[
            (id, ts, ts.year, ts.month, ts.weekday(), ts.weekday() > 4)
            for id, ts in hours.items()
        ],
        fact_concentration=[
            (*key, *rng.choices([None, 0.0, 20.25, 50.0, 50.5, 90.0], k=2))
            for key in fact_keys
        ],
        fact_temperature=[
            (*key, *rng.choices([None, 0.0, -2.5, 30.0], k=2), None)
            for key in fact_keys[::3]
        ],
    )


@pytest.mark.parametrize(
    "name",
    [name for name in catalog() if hasattr(reports, name) and sql.has_statement(name)],
)
def test_report_matches_reference_sql_on_edge_cases(spark, edge_cases, name):
    assert_matches_sql(catalog()[name](spark, edge_cases), name, edge_cases)


def test_climate_only_hours_have_null_timestamp_unless_coalesced(loaded_lake):
    star = loaded_lake.warehouse.star()
    fact_filter = FactFilter.of_day(date(2023, 4, 8), location_id=328)
    common_rows = [
        (15.0, -3.0, datetime(2023, 4, 8, 0)),
        (1000.0, None, datetime(2023, 4, 8, 1)),
    ]
    for coalesce_time, ts in ((False, None), (True, datetime(2023, 4, 8, 3))):
        series_df = lookups.combined_series(star, fact_filter, coalesce_time)
        assert_same_rows(
            series_df.select("p_1", "temperature", "ts"),
            [*common_rows, (None, 60.0, ts)],
        )


def test_loaded_hours_are_sorted_descending(spark, data_dir):
    hours = [
        row.ts for row in lookups.loaded_hours(Snapshot(spark, data_dir).star).collect()
    ]
    assert hours == sorted(hours, reverse=True)


def get_fact_scan_node(df) -> str:
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return next(
        node
        for node in plan.split("\n\n")
        if "Scan parquet" in node and "fact_concentration" in node
    )


@pytest.mark.parametrize("name", ["locations_by_country", "locations_by_city"])
def test_year_filter_is_pushed_down_to_tables_not_partitioned_by_day(
    spark, data_dir, name
):
    scan = get_fact_scan_node(catalog()[name](spark, data_dir))
    assert "GreaterThanOrEqual(time_id,70128)" in scan and "LessThan(time_id," in scan


def test_approx_location_counts_are_within_tolerance(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql(
        f"""SELECT country, grain, CAST(date_trunc(grain, day) AS DATE), count(DISTINCT location_id)
        FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM ({sql.statement("particle_facts")}))
        WHERE country <> '' GROUP BY ALL"""
    )
    estimates = {
        row[:3]: row[3]
        for row in reports.approx_active_locations(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in exact_counts.fetchall()}, rel=0.05, abs=2
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    sorted_values = connect_duckdb(data_dir).sql(
        f"""SELECT sensor_type, measure, list(number ORDER BY number) FROM ({sql.statement("judged_readings")})
        UNPIVOT (number FOR measure IN (temperature, humidity, pressure, p_1, p_2))
        WHERE isfinite(number) GROUP BY ALL"""
    )
    values_by_group = {row[:2]: row[2] for row in sorted_values.fetchall()}
    rows = readings.approx_measure_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * len(values_by_group)
    for row in rows:
        values = values_by_group[row.sensor_type, row.measure]
        min_rank = bisect_left(values, row.approx_value) + 1
        max_rank = bisect_right(values, row.approx_value)
        tolerance = 0.002 * len(values) + 1
        assert row.value_count == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= len(values) * row.pct / 100 <= max_rank + tolerance
        )


def test_busiest_locations_are_counted_exactly(spark, data_dir):
    expected = connect_duckdb(data_dir).sql(
        """SELECT location_id, count(*) AS n, CAST(sum(count(*)) OVER () AS BIGINT) AS total
        FROM raw_readings WHERE location_id IS NOT NULL GROUP BY location_id QUALIFY n >= 0.003 * total"""
    )
    assert_same_rows(
        readings.approx_busiest_locations(spark, data_dir), expected.fetchall()
    )
