"""Tests for model accuracy on held-out data and for the absence of data leakage."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, pmod, spark_partition_id

from sensorlake.analytics.common import location_levels, outdoor_p_1, regions
from sensorlake.functions.clock import ceil_time_id
from sensorlake.model import CONCENTRATION, LOCATION, SENSOR
from sensorlake.models import (
    anomalies,
    forecast,
    humidity,
    indoor,
    kriging,
    profiles,
    unmonitored,
)
from sensorlake.sources.snapshot import Snapshot
from sensorlake.star import StarSchema
from tests.support import assert_same_rows, create_df, write_snapshot

OBSERVATIONS_SCHEMA = "lat_node bigint, lon_node bigint, time_id bigint, location_count bigint, trend double, anomaly double"


@pytest.fixture(scope="module")
def star(spark, data_dir) -> StarSchema:
    return Snapshot(spark, data_dir).star


def with_replaced_column(
    star: StarSchema, table, column: str, expression: str
) -> StarSchema:
    return StarSchema(
        lambda spec: (
            star[spec].withColumn(column, expr(expression))
            if spec is table
            else star[spec]
        )
    )


def to_sorted_pandas(df, *sort_keys: str):
    return df.toArrow().to_pandas().sort_values(list(sort_keys), ignore_index=True)


def test_forecast_partition_count_scales_with_fact_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("sensorlake.runtime.ROWS_PER_TASK", 100, raising=False)
    hours = [
        {"time_id": 72456 + hour, "ts": datetime(2023, 4, 8, hour)} for hour in range(2)
    ]
    sensors = [(sensor_id, "DUST", False) for sensor_id in range(1600)]
    facts = [
        {"location_id": 1, "sensor_id": sensor_id, "p_1": 5.0, **hour}
        for sensor_id, *_ in sensors
        for hour in hours
    ]
    tables = {
        "dim_time": hours,
        "dim_sensor": sensors,
        "dim_location": [{"location_id": 1}],
    }
    features_df = forecast._build_hourly_features(
        Snapshot(
            spark, write_snapshot(tmp_path, **tables, fact_concentration=facts)
        ).star
    )
    partition_sizes = np.bincount(
        [
            row.task
            for row in features_df.withColumn("task", spark_partition_id()).collect()
        ]
    )
    assert partition_sizes.sum() == 1600 and partition_sizes.max() <= 100


def test_forecast_beats_persistence_baseline_without_lookahead(star):
    test_from = datetime(2023, 4, 5)
    sort_keys = ("location_id", "sensor_id", "ts")
    predictions = to_sorted_pandas(
        forecast.forecast_next_hour(star, test_from), *sort_keys
    )
    assert (
        len(predictions) > 1000
        and predictions.ts.min() == test_from
        and predictions.predicted_p_1.between(0, 1000).all()
    )
    error, persistence_error = (
        (predictions[name] - predictions.actual_p_1).abs()
        for name in ("predicted_p_1", "previous_p_1")
    )
    assert error.mean() < 0.95 * persistence_error.mean()

    perturbed_star = with_replaced_column(
        star,
        CONCENTRATION,
        "p_1",
        f"if(time_id >= {ceil_time_id(test_from)}, p_1 / 9, p_1)",
    )
    perturbed = to_sorted_pandas(
        forecast.forecast_next_hour(perturbed_star, test_from), *sort_keys
    )
    is_first_hour = predictions.ts == test_from
    assert np.allclose(
        perturbed.predicted_p_1[is_first_hour],
        predictions.predicted_p_1[is_first_hour],
        rtol=1e-9,
    )


def test_held_out_estimates_beat_daily_mean_without_fold_leakage(star):
    estimates = to_sorted_pandas(
        unmonitored.estimate_held_out(star), "location_id", "day"
    )
    by_day, by_day_fold = (
        estimates.groupby(key).actual_p_1 for key in ("day", ["day", "fold"])
    )
    baseline = (by_day.transform("sum") - by_day_fold.transform("sum")) / (
        by_day.transform("count") - by_day_fold.transform("count")
    )
    assert (estimates.predicted_p_1 - estimates.actual_p_1).abs().mean() < 0.9 * (
        baseline - estimates.actual_p_1
    ).abs().mean()

    perturbed_star = with_replaced_column(
        star, CONCENTRATION, "p_1", "if(location_id % 5 = 3, p_1 / 9, p_1)"
    )
    perturbed = to_sorted_pandas(
        unmonitored.estimate_held_out(perturbed_star), "location_id", "day"
    )
    assert np.allclose(
        perturbed.predicted_p_1[estimates.fold == 3],
        estimates.predicted_p_1[estimates.fold == 3],
        rtol=1e-9,
    )


def test_indoor_sensors_score_higher_than_outdoor_without_label_leakage(star):
    scores = to_sorted_pandas(indoor.indoor_scores(star, 24), "sensor_id")
    indoor_scores, outdoor_scores = (
        scores.indoor_score[scores.is_indoor == label].to_numpy()
        for label in (True, False)
    )
    assert (indoor_scores[:, None] > outdoor_scores[None]).mean() > 0.85

    flipped_star = with_replaced_column(
        star, SENSOR, "is_indoor", "is_indoor != (sensor_id % 5 = 2)"
    )
    flipped_scores = to_sorted_pandas(
        indoor.indoor_scores(flipped_star, 24), "sensor_id"
    )
    assert np.allclose(
        flipped_scores.indoor_score[scores.fold == 2],
        scores.indoor_score[scores.fold == 2],
        rtol=1e-6,
    )
    unlabelled_scores = to_sorted_pandas(
        indoor.indoor_scores(
            with_replaced_column(star, SENSOR, "is_indoor", "false"), 24
        ),
        "sensor_id",
    )
    assert (
        len(unlabelled_scores) == len(scores)
        and unlabelled_scores.indoor_score.between(0, 0.5).all()
    )


def test_humidity_fit_recovers_coefficients_and_returns_nulls_for_degenerate_input(
    spark,
):
    grid = [(float(h), float(t)) for h in range(10, 90, 7) for t in range(-5, 20, 3)]
    rows = [("plane", h, t, float(np.expm1(1 + 0.02 * h - 0.01 * t))) for h, t in grid]
    rows += [("collinear", h, h / 3, h) for h, _ in grid] + [
        ("constant", 0.1, t, 5.0) for _, t in grid
    ]
    observations_df = create_df(
        spark,
        "sensor_type string, humidity double, temperature double, p_1 double",
        rows,
    )
    fits = {
        row[0]: row[2:]
        for row in humidity.fit_humidity_effect(observations_df, 100).collect()
    }
    null_fit = (None,) * 4
    assert fits == {
        "plane": pytest.approx((1, 0.02, -0.01, 0), abs=1e-7),
        "collinear": null_fit,
        "constant": null_fit,
    }


def reference_kmeans_cost(points: np.ndarray, seed: int) -> float:
    """Return the within-cluster sum of squares for standard k-means with one random initialisation."""
    centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
    for _ in range(20):
        squared_distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        assignments = squared_distances.argmin(axis=1)
        centroids = np.stack(
            [
                points[assignments == cluster_no].mean(axis=0)
                for cluster_no in set(assignments)
            ]
        )
    return squared_distances.min(axis=1).sum()


def test_profiles_are_assigned_to_nearest_centroid(star):
    profiles_df = profiles.build_daily_profiles(star)
    assignments = to_sorted_pandas(
        profiles.cluster_profiles(profiles_df, 4), "location_id"
    )
    points = np.stack(to_sorted_pandas(profiles_df, "location_id").profile)
    centroids = np.stack(
        [
            points[assignments.cluster_no == cluster_no].mean(axis=0)
            for cluster_no in range(4)
        ]
    )
    distances = np.linalg.norm(points[:, None] - centroids[None], axis=2)
    assert np.allclose(points.mean(axis=1), 0) and np.allclose(
        assignments.amplitude, np.ptp(points, axis=1)
    )
    assert np.allclose(assignments.centre_distance, distances.min(axis=1))
    assert len(points) >= 50
    assert (assignments.centre_distance**2).sum() <= 1.5 * min(
        reference_kmeans_cost(points, seed) for seed in range(200)
    )


@pytest.mark.parametrize(
    ("levels", "clusters"),
    [([], 0), ([1, 1, 1], 1), ([1, 2, 1], 2), ([0] * 50 + [1e-9, 1, 1e6], 4)],
)
def test_cluster_count_is_capped_by_distinct_profile_count(spark, levels, clusters):
    rows = [
        (location_id, [float(level)] * profiles.HOURS_PER_DAY)
        for location_id, level in enumerate(levels)
    ]
    assignments = profiles.cluster_profiles(
        create_df(spark, "location_id bigint, profile array<double>", rows), 4
    ).collect()
    assert (
        len(assignments) == len(levels)
        and len({row.cluster_no for row in assignments}) == clusters
    )


def test_detects_injected_faults(star):
    """Inject one synthetic fault into each of four healthy sensors at the high-density test site for one day."""
    day = date(2023, 4, 4)
    hour_expr = "(time_id % 24)"
    baseline_scores = to_sorted_pandas(
        anomalies.fault_scores(star, 5.0), "sensor_id", "day"
    )
    assert baseline_scores.is_suspect.mean() < 0.1
    site_df = star.concentration.where(
        (col("location_id") == 328) & (col("day") == day)
    ).dropna(subset="p_1")
    high_coverage_ids = {
        row.sensor_id
        for row in site_df.groupBy("sensor_id").count().where("count > 20").collect()
    }
    candidate_ids = sorted(
        high_coverage_ids
        & set(
            baseline_scores.sensor_id[
                (baseline_scores.day == day) & ~baseline_scores.is_suspect
            ]
        )
    )
    faults = {
        "stuck": "17",
        "noise": f"p_1 * if({hour_expr} % 2 = 0, 12, 1 / 12)",
        "bias": "p_1 * 12",
        "drift": f"p_1 * {hour_expr}",
    }
    when_clauses = " ".join(
        f"WHEN {sensor_id} THEN {expression}"
        for sensor_id, expression in zip(candidate_ids, faults.values())
    )
    faulty_star = with_replaced_column(
        star,
        CONCENTRATION,
        "p_1",
        f"if(day = '{day}', CASE sensor_id {when_clauses} ELSE p_1 END, p_1)",
    )

    scores = to_sorted_pandas(
        anomalies.fault_scores(faulty_star, 5.0), "sensor_id"
    ).set_index(["sensor_id", "day"])
    assert len(candidate_ids) >= len(faults)
    for sensor_id, fault_type in zip(candidate_ids, faults):
        assert (
            scores.loc[(sensor_id, day), f"{fault_type}_score"] > 5
            and scores.loc[(sensor_id, day), "is_suspect"]
        )


def test_detects_bias_in_sensor_without_neighbours(star):
    """Inject a synthetic bias into a sensor that is the only one in its grid cell."""
    day = date(2023, 4, 4)
    counts_df = (
        outdoor_p_1(star)
        .where(col("day") == day)
        .groupBy("location_id", "sensor_id")
        .count()
    )
    cells = to_sorted_pandas(
        counts_df.join(regions(star, 2), "location_id"), "sensor_id"
    )
    isolated_id = cells[
        ~cells.duplicated(["lat_cell", "lon_cell"], keep=False) & (cells["count"] > 20)
    ].sensor_id.iloc[0]
    faulty_star = with_replaced_column(
        star,
        CONCENTRATION,
        "p_1",
        f"if(day = '{day}' AND sensor_id = {isolated_id}, p_1 * 30, p_1)",
    )
    scores = to_sorted_pandas(
        anomalies.fault_scores(faulty_star, 5.0), "sensor_id"
    ).set_index(["sensor_id", "day"])
    assert (
        scores.loc[(isolated_id, day), "bias_score"] > 5
        and scores.bias_score.isna().mean() < 0.05
    )


def test_kriging_prediction_intervals_cover_held_out_nodes(spark, data_dir):
    star = Snapshot(spark, data_dir.replace("sf0.01", "sf0.1")).star
    node_columns = [
        (floor(col(name) * 2 + 0.5) / 2).alias(name)
        for name in ("latitude", "longitude")
    ]
    is_held_out = pmod(F.hash(*node_columns), lit(5)) == 0
    train_star = StarSchema(
        lambda spec: star[spec].where(~is_held_out) if spec is LOCATION else star[spec]
    )
    held_out_df = star.locations.where(is_held_out).select("location_id", *node_columns)
    actual_df = location_levels(star, "ts").join(held_out_df, "location_id")
    predictions = to_sorted_pandas(
        kriging.surface_with_uncertainty(train_star, 60).join(
            actual_df, ["latitude", "longitude", "ts"]
        ),
        "ts",
    )
    assert (
        0.85
        < predictions.p_1.between(predictions.low_p_1, predictions.high_p_1).mean()
        < 0.95
    )
    assert (predictions.low_p_1 <= predictions.field_low_p_1).all() and (
        predictions.field_high_p_1 <= predictions.high_p_1
    ).all()
    log_actual = np.log1p(predictions.p_1)
    baseline_mae = (
        (log_actual - log_actual.groupby(predictions.ts).transform("mean")).abs().mean()
    )
    assert (np.log1p(predictions.estimate_p_1) - log_actual).abs().mean() < baseline_mae


def test_kriging_beats_hourly_mean_on_held_out_nodes(star):
    observations_df = kriging.node_observations(star)
    is_held_out = pmod(F.hash("lat_node", "lon_node"), lit(5)) == 0
    covariance = kriging.fit_covariance(observations_df.where(~is_held_out))
    kriged_df = kriging.krige(
        observations_df.where(~is_held_out), covariance, 120
    ).drop("location_count")
    predictions = to_sorted_pandas(
        kriged_df.join(
            observations_df.where(is_held_out), ["lat_node", "lon_node", "time_id"]
        ),
        "time_id",
    )
    error = (predictions.level - predictions.trend - predictions.anomaly).abs()
    assert error.mean() < 0.9 * predictions.anomaly.abs().mean()
    assert (
        error
        < 1.645
        * np.sqrt(
            predictions.variance
            + covariance.local_variance / predictions.location_count
        )
    ).mean() > 0.8


@pytest.mark.parametrize(
    ("humidities", "left", "variance"),
    [
        ((40.0, 80.0), (0.0, 0.0), 0.16),
        ((80.0, 40.0), (-0.4, 0.4), 0.0),
        ((None, None), (-0.4, 0.4), 0.0),
    ],
)
def test_humidity_adjustment_removes_only_positive_humidity_effect(
    spark, humidities, left, variance
):
    observations_df = create_df(
        spark,
        OBSERVATIONS_SCHEMA,
        [
            (0, node, 0, 1, 3.0, anomaly)
            for node, anomaly in enumerate((-0.4, 0.4, 0.7))
        ],
    )
    humidity_schema = (
        "lat_node bigint, lon_node bigint, time_id bigint, humidity double"
    )
    humidity_df = create_df(
        spark,
        humidity_schema,
        [(0, node, 0, value) for node, value in enumerate(humidities)],
    )
    adjusted_df, removed_variance = kriging.adjust_to_mean_humidity(
        observations_df, humidity_df
    )
    assert_same_rows(
        adjusted_df.select("lon_node", "anomaly"), list(enumerate((*left, 0.7)))
    )
    assert removed_variance == pytest.approx(variance)


@pytest.mark.parametrize(("latitude", "reach_km"), [(70, 60), (50, 200), (-89.5, 60)])
def test_kriging_interpolates_every_node_within_search_radius(
    spark, latitude, reach_km
):
    site = (int(2 * latitude), 1)
    grid = np.indices((361, 720)).reshape(2, -1).T - (180, 0)
    observations_df = create_df(spark, OBSERVATIONS_SCHEMA, [(*site, 0, 1, 3.0, 1.0)])
    kriged_df = kriging.krige(
        observations_df, kriging.Covariance(1, 100, 0.5, 2, 0.5), reach_km
    )
    nodes_in_radius = grid[
        kriging._chord_distances_km(np.array([site]), grid)[0] <= reach_km
    ]
    assert_same_rows(kriged_df.select("lat_node", "lon_node"), nodes_in_radius.tolist())


def test_kriging_single_observation_matches_closed_form_across_antimeridian(spark):
    observations_df = create_df(spark, OBSERVATIONS_SCHEMA, [(0, 0, 23, 2, 3.0, 1.0)])
    kriged_df = kriging.krige(
        observations_df, kriging.Covariance(1, 100, 0.5, 2, 0.5), 60
    )
    correlation = float(np.exp(-2 * 6371 * np.sin(np.radians(0.25)) / 100))
    neighbours = [
        (*node, 23, 0, 3 + correlation / 2, 1 - correlation**2 / 2)
        for node in ((1, 0), (-1, 0), (0, 1), (0, 719))
    ]
    assert_same_rows(kriged_df, [(0, 0, 23, 2, 3.5, 0.5), *neighbours])
