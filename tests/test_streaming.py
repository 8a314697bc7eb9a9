"""Test streaming jobs on twelve days of late, duplicate and future-dated readings, so watermarks advance and windows close."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from sensorlake.model import RAW_READING_SCHEMA
from sensorlake.sources.snapshot import Snapshot
from sensorlake.streaming import episodes, feed, readings, windows
from sensorlake.streaming.base import TimelyReadingJob, join_static_dimension
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    create_df,
    write_snapshot,
)

START = datetime(2023, 3, 8)

JOBS = {
    "stream_hourly_means": readings.HourlyMeans,
    "stream_distinct_readings": readings.DistinctReadings,
    "stream_current_values": readings.CurrentValues,
    "stream_city_sliding_means": windows.CitySlidingMeans,
    "stream_particle_climate_pairs": windows.ParticleClimatePairs,
    "stream_sensor_sessions": episodes.SensorSessions,
    "stream_particle_alerts": episodes.ParticleAlerts,
}


def make_reading(offset_hours: float, p1: str | None) -> dict:
    ts = START + timedelta(hours=offset_hours)
    return {
        "file_name": "a",
        "line_no": 1,
        "sensor_id": 1,
        "location_id": 1,
        "ts": ts,
        "p1": p1,
        "staged_at": ts,
    }


def deliver(job, rows: list[dict]) -> None:
    create_df(job.spark, RAW_READING_SCHEMA, rows).write.mode("append").parquet(
        f"{job.path}/inbox"
    )
    job.run(feed.reading_stream(job.spark, f"{job.path}/inbox"))


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory) -> Snapshot:
    """Build a snapshot of synthetic readings, including invalid values, that arrive in daily batches."""
    rng, rows = random.Random(5), []
    for line_no in range(4000):
        staged_at = START + timedelta(days=rng.randrange(12))
        delay_minutes = rng.choice(
            [
                -5,
                0,
                72 * 60 - 1e-6,
                72 * 60,
                500 * 60,
                *(rng.randrange(864) * 5 for _ in range(40)),
            ]
        )
        sensor_id = rng.randrange(4)
        rows.append(
            {
                "file_name": rng.choice("ab"),
                "line_no": line_no,
                "sensor_id": sensor_id if rng.random() > 0.01 else None,
                "location_id": sensor_id % 2,
                "ts": (
                    staged_at - timedelta(minutes=delay_minutes)
                    if rng.random() > 0.01
                    else None
                ),
                "p1": rng.choice(
                    [None, "junk", "35", "40", "50", "51", "60", "70", "80", "90", "95"]
                ),
                "temperature": rng.choice([None, "-3.5", "20"]),
                "staged_at": staged_at,
            }
        )
    sensors = [(sensor_id, "DUST", sensor_id == 3) for sensor_id in range(4)]
    locations = [
        {"location_id": id, "country": "", "state": "", "city": f"City {id}"}
        for id in range(2)
    ]
    tables = {
        "raw_readings": rows + rows[::50],
        "dim_sensor": sensors,
        "dim_location": locations,
    }
    return Snapshot(
        spark, write_snapshot(tmp_path_factory.mktemp("readings"), **tables)
    )


@pytest.mark.parametrize("name", JOBS)
def test_result_is_independent_of_batching_and_restarts(
    spark, snapshot, tmp_path, monkeypatch, name
):
    job = JOBS[name](
        spark,
        str(tmp_path),
        *[snapshot.star] * (JOBS[name] is windows.CitySlidingMeans),
    )
    inbox = str(tmp_path / "inbox")
    original_apply = job.apply

    def apply_then_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise InterruptedError("stopped before the checkpoint")

    for index, input_df in enumerate(
        feed.split_by_arrival(snapshot.readings, "staged_at", 4)
    ):
        input_df.write.mode("append").parquet(inbox)
        if index == 1:
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="stopped before the checkpoint"
            ):
                patch.setattr(job, "apply", apply_then_fail)
                job.run(feed.reading_stream(spark, inbox))
        job.run(feed.reading_stream(spark, inbox))

    assert job.is_done(3) and not job.is_done(4) and not spark.streams.active
    assert_matches_sql(job.result(), name, snapshot.folder)
    if isinstance(job, TimelyReadingJob):
        untimely_sql = "FROM raw_readings WHERE ts IS NULL OR staged_at < ts OR staged_at >= ts + INTERVAL 72 HOUR"
        assert_same_rows(
            job.untimely(),
            connect_duckdb(snapshot.folder).sql(untimely_sql).to_arrow_table(),
        )
    if job.output.partition is episodes.SETTLED_PARTITION:
        assert job.output.read(["true"]).count() > job.output.read(["false"]).count()


def test_alerts_recover_from_failure_between_table_writes(
    spark, snapshot, tmp_path, stopped_before
):
    job = episodes.ParticleAlerts(spark, str(tmp_path))
    inbox = str(tmp_path / "inbox")
    snapshot.readings.write.parquet(inbox)
    with stopped_before("carried"):
        job.run(feed.reading_stream(spark, inbox))
    job.run(feed.reading_stream(spark, inbox))
    assert_matches_sql(job.result(), "stream_particle_alerts", snapshot.folder)
    assert job.carried.read().count() == 4


def test_month_long_alert_is_updated_from_bounded_state(spark, tmp_path, monkeypatch):
    job = episodes.ParticleAlerts(spark, str(tmp_path))
    input_counts = []
    original_find_alerts = episodes.find_alerts
    monkeypatch.setattr(
        episodes,
        "find_alerts",
        lambda df, rule: input_counts.append(df.count())
        or original_find_alerts(df, rule),
    )
    deliver(
        job, [make_reading(hours, "99" if hours == 9 else "60") for hours in range(720)]
    )
    deliver(job, [make_reading(720, "20")])
    assert_same_rows(
        job.result(),
        [(1, START + timedelta(hours=2), START + timedelta(hours=720), 99.0)],
    )
    assert input_counts == [720, 3 + 72 + 1]


def test_single_hour_batch_rewrites_only_its_partition(spark, tmp_path):
    job = readings.HourlyMeans(spark, str(tmp_path))
    deliver(job, [make_reading(hours, "10") for hours in range(6)])
    signatures_before = job.output.signatures()
    deliver(job, [make_reading(3.5, "30")])
    assert len(signatures_before.items() - job.output.signatures().items()) == 1
    assert sorted(row.p_1 for row in job.result().collect()) == [10] * 5 + [20]


def test_pairing_splits_skewed_location_timestamp_across_partitions(
    spark, tmp_path, monkeypatch
):
    job = windows.ParticleClimatePairs(spark, str(tmp_path))
    partition_sizes = []

    def record_partition_sizes(batch_df, batch_id):
        partition_sizes.extend(
            row["count"]
            for row in batch_df.groupBy(spark_partition_id()).count().collect()
        )

    monkeypatch.setattr(job, "apply", record_partition_sizes)
    deliver(
        job,
        [
            make_reading(0, None) | {"temperature": "5"},
            *(make_reading(0, "9") | {"sensor_id": id} for id in range(800)),
        ],
    )
    assert sum(partition_sizes) == 800 and max(partition_sizes) < 400


def test_pairing_stores_readings_once_and_recovers_from_failure_between_table_writes(
    spark, tmp_path, stopped_before
):
    job = windows.ParticleClimatePairs(spark, str(tmp_path))
    inbox = str(tmp_path / "inbox")
    before_midnight = make_reading(24 - 1 / 60, "7")
    after_midnight = make_reading(24 + 4 / 60, "9") | {"temperature": "5"}
    deliver(job, [before_midnight, make_reading(24 - 2 / 60, "8")])
    with stopped_before("/pairs/"):
        deliver(job, [after_midnight])
    job.run(feed.reading_stream(spark, inbox))
    deliver(job, [make_reading(25, None)])
    expected = [
        (1, 1, ts, p_1, 1, after_midnight["ts"], 5.0, None)
        for ts, p_1 in [(before_midnight["ts"], 7.0), (after_midnight["ts"], 9.0)]
    ]
    assert_same_rows(job.result(), expected)
    assert not (tmp_path / "checkpoints/output/state").exists()
    assert_same_rows(
        job.recent.read().groupBy("side").count(), [("particle", 3), ("climate", 1)]
    )


def test_pairing_cleans_batch_once_and_scans_each_join_side_separately(
    spark, tmp_path, rows_read
):
    job = windows.ParticleClimatePairs(spark, str(tmp_path))
    particle_rows = [make_reading(hours, "9") for hours in range(30)]
    climate_rows = [
        make_reading(hours, None) | {"temperature": "5"} for hours in range(20)
    ]
    deliver(job, particle_rows + climate_rows)
    # The side output, cleaning, copy to `recent` and join each scan all rows; skew detection scans only particle rows.
    assert rows_read() == 4 * len(particle_rows + climate_rows) + len(particle_rows)
    assert job.result().count() == 20


def test_pairing_handles_duplicate_combined_and_invalid_readings(spark, tmp_path):
    job = windows.ParticleClimatePairs(spark, str(tmp_path))
    combined_reading = make_reading(0, "9") | {"temperature": "5"}
    # Synthetic field overrides, each of which makes the reading invalid.
    invalid_overrides = [
        {"sensor_id": None},
        {"location_id": None},
        {"ts": None},
        {"temperature": ""},
        {"pressure": "junk"},
    ]
    deliver(
        job,
        [
            *(combined_reading | override for override in invalid_overrides),
            make_reading(0, None) | {"humidity": "40"},
        ],
    )
    assert job.is_done(0) and job.result().isEmpty() and job.untimely().count() == 1
    deliver(job, [combined_reading, combined_reading])
    assert_same_rows(job.result(), [(1, 1, START, 9.0, 1, START, 5.0, None)] * 4)
    stored_df = job.recent.read().select("side", "p_1", "temperature")
    assert_same_rows(stored_df, [("particle", 9.0, None), ("climate", None, 5.0)] * 2)


@pytest.mark.parametrize(
    "row_limit, join", [(10, "BroadcastHashJoin"), (0, "ShuffledHashJoin")]
)
def test_latest_values_filters_to_latest_timestamps_before_sorting(
    spark, tmp_path, monkeypatch, executed_plans, row_limit, join
):
    monkeypatch.setattr("sensorlake.runtime.BROADCAST_ROW_LIMIT", row_limit)
    job = readings.CurrentValues(spark, str(tmp_path))
    deliver(
        job,
        [
            make_reading(0, "9") | {"temperature": "5"},
            make_reading(1, "8"),
            make_reading(1, "7") | {"line_no": 2},
        ],
    )
    [merge_plan] = [plan for plan in executed_plans() if "SortAggregate" in plan]
    assert f"{join} LeftSemi" in merge_plan.partition("SortAggregate")[2]
    assert_same_rows(
        job.result().select("measure", "latest_value"),
        [("p_1", 7.0), ("temperature", 5.0)],
    )


def test_salted_dimension_join_matches_unsalted_join(snapshot):
    sensors_df = snapshot.star.sensors.filter("NOT is_indoor").select("sensor_id")
    salted_df = join_static_dimension(
        snapshot.readings, sensors_df, "sensor_id", row_limit=0
    )
    assert_same_rows(salted_df, snapshot.readings.join(sensors_df, "sensor_id"))
