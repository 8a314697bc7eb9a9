"""Test the spatial and graph operators against brute-force reference results."""

import json
import random
from fractions import Fraction

import pytest

from sensorlake.operators import geocoding
from sensorlake.operators.components import with_component
from sensorlake.operators.polygons import find_containing_areas
from sensorlake.queries import reports
from sensorlake.runtime import settings
from sensorlake.sources.boundaries import BOUNDARY_SCHEMA, read_boundaries
from tests.examples import make_rectangle
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    write_snapshot,
)

DEGREES_PER_METRE = 1 / 111_194.93


def contains_point(area: dict, lat: float, lon: float) -> bool:
    crossings = 0
    for ring in area["rings"]:
        for start, end in zip(ring, ring[1:] + ring[:1]):
            if (start["lat"] > lat) != (end["lat"] > lat):
                x1, y1, x2, y2 = map(
                    Fraction, (start["lon"], start["lat"], end["lon"], end["lat"])
                )
                crossings += x1 + (Fraction(lat) - y1) * (x2 - x1) / (y2 - y1) > lon
    return crossings % 2 == 1


def test_point_in_polygon_matches_exact_arithmetic(spark):
    """Vertices and points share a coarse grid, so that many points lie exactly on edges and corners."""
    rng = random.Random(1)

    def make_random_ring(scale: float, num_vertices: int) -> list[dict]:
        return [
            {"lon": rng.randint(-8, 8) * scale, "lat": rng.randint(-8, 8) * scale}
            for _ in range(num_vertices)
        ]

    scales = (1 / 128, 1 / 4, 4, 32)
    polygons = [
        [make_random_ring(scale, rng.choice((3, 5, 40))) for _ in range(num_rings)]
        for scale in scales
        for num_rings in (1, 1, 2)
    ]
    polygons += [
        [],
        [[]],
        [make_rectangle(-2, -2, 2, 2), make_rectangle(-1, -1, 1, 1)],
        [make_rectangle(-1e9, -1e9, 1e9, 1e9)],
    ]
    areas = [
        {"area_id": area_id, "rings": rings} for area_id, rings in enumerate(polygons)
    ]
    points = {
        (y * scale, x * scale)
        for scale in scales
        for y in range(-9, 10)
        for x in range(-9, 10)
    } | {(1e300, 0)}

    expected = [
        (lat, lon, area["area_id"])
        for area in areas
        for lat, lon in points
        if contains_point(area, lat, lon)
    ]
    actual_df = find_containing_areas(
        create_df(spark, "lat double, lon double", points),
        create_df(spark, BOUNDARY_SCHEMA, areas),
    )
    assert sorted(actual_df.collect()) == sorted(expected)


def test_geocodes_with_geojson_boundaries(spark, tmp_path):
    def make_ring(west, east):
        return [[west, 0], [east, 0], [east, 1], [west, 1], [west, 0]]

    features = [
        (
            {"area_id": 1, "layer": "address", "priority": 1, "city": "A"},
            "MultiPolygon",
            [[make_ring(0, 1)], [make_ring(2, 3)]],
        ),
        (
            {"area_id": 2, "layer": "timezone", "priority": 1, "timezone": "UTC"},
            "Polygon",
            [make_ring(0, 2)],
        ),
        ({"area_id": 3, "layer": "address", "priority": 0}, "Point", [0.5, 0.5]),
    ]
    path = tmp_path / "map.geojsonl"
    records = (
        {"properties": props, "geometry": {"type": geom_type, "coordinates": coords}}
        for props, geom_type, coords in features
    )
    path.write_text("\n".join(map(json.dumps, records)))
    points_df = create_df(
        spark, "lat double, lon double", [(0.5, lon) for lon in (0.5, 1.5, 2.5, 3.5)]
    )
    geocoded_df = geocoding.with_place(points_df, read_boundaries(spark, str(path)))
    assert_same_rows(
        geocoded_df.select("lon", "place.area_id", "place.city", "place.timezone"),
        [
            (0.5, 1, "A", "UTC"),
            (1.5, None, "", "UTC"),
            (2.5, 1, "A", None),
            (3.5, None, "", None),
        ],
    )


@pytest.fixture(scope="module")
def awkward_map(spark, tmp_path_factory):
    """Write a snapshot of locations that cover spatial edge cases.

    Includes clusters of varying density, points near the pole and the antimeridian, and pairs of dense lines
    spaced just inside or outside the clustering distance.
    """
    rng = random.Random(2)
    points = (
        [(50.0, 8.0)] * 40
        + [(50.0, 8.0 + DEGREES_PER_METRE)] * 40
        + [(90.0, 0.0), (90.0, 77.0), (-30.0, 100.0)]
    )
    for stddev_m, count in ((0.3, 80), (5, 60), (300, 100), (4_000, 200), (90_000, 60)):
        points += [
            (
                rng.gauss(50, stddev_m * DEGREES_PER_METRE),
                rng.gauss(8, stddev_m * DEGREES_PER_METRE),
            )
            for _ in range(count)
        ]
    points += [(rng.uniform(89.97, 90), rng.uniform(-180, 180)) for _ in range(30)]
    points += [
        (rng.gauss(-17, 0.01), rng.choice((-1, 1)) * rng.uniform(179.98, 180))
        for _ in range(30)
    ]
    for lon, gap_m in ((20, 1003), (30, 1000.3), (40, 1001)):
        offset_deg = gap_m * DEGREES_PER_METRE / 2**0.5
        line = [
            (step * DEGREES_PER_METRE, lon + step * DEGREES_PER_METRE)
            for step in range(150)
        ]
        points += line + [(lat - offset_deg, lon + offset_deg) for lat, lon in line]
    ids = rng.sample(range(-1000, 100_000), len(points))
    locations = [
        {"location_id": location_id, "latitude": lat, "longitude": lon}
        for location_id, (lat, lon) in zip(ids, points)
    ]
    return write_snapshot(tmp_path_factory.mktemp("map"), dim_location=locations)


def test_nearest_locations_match_brute_force(spark, awkward_map):
    assert_matches_sql(
        reports.nearest_locations(spark, awkward_map), "nearest_locations", awkward_map
    )


def test_location_clusters_match_brute_force(spark, awkward_map):
    assert_matches_sql(
        reports.location_clusters(spark, awkward_map), "location_clusters", awkward_map
    )


def test_connected_components_handle_long_chains_across_partitions(spark):
    rng = random.Random(3)
    ids = rng.sample(range(-(2**60), 2**60), 900)
    chain_ids = ids[:600]
    star_ids = ids[600:890]
    isolated_ids = ids[890:]
    edges = [
        *zip(chain_ids, chain_ids[1:]),
        *((max(star_ids), node_id) for node_id in star_ids),
        (chain_ids[1], chain_ids[0]),
    ]
    nodes_df = create_df(spark, "id bigint", [(node_id,) for node_id in ids])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual_df = with_component(
            nodes_df, "id", create_df(spark, "a bigint, b bigint", edges), "component"
        )
    components = [chain_ids, star_ids, *([node_id] for node_id in isolated_ids)]
    assert_same_rows(
        actual_df,
        [
            (node_id, min(component))
            for component in components
            for node_id in component
        ],
    )
