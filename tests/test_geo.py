"""Tests for distance functions and area filters, including edge cases at the poles and the antimeridian."""

import random

import numpy as np
import pytest

from closequarters.functions import geo
from closequarters.operators.filters import in_area
from closequarters.operators.harbors import with_harbor, with_nearest_harbor
from closequarters.sources.dataset import TABLE_SCHEMAS
from closequarters.study import Study
from tests.brute_force import distance_nm
from tests.comparison import to_records
from tests.fleet import make_dataframe


def make_random_coordinates(count, seed):
    rng = random.Random(seed)
    return [
        {"lat": rng.uniform(-90, 90), "lon": rng.uniform(-180, 180)}
        for _ in range(count)
    ]


def test_distance_functions_match_known_distances(spark):
    known_distances = {
        (55, 14, 55, 14): 0,
        (55, 14, 56, 14): 60.0404607,
        (0, 179.5, 0, -179.5): 60.0404607,
        (89.5, 0, 89.5, 180): 60.0404607,
        (8, 0, -8, 180): 10807.282932,
    }
    expected = pytest.approx(list(known_distances.values()))
    pairs_df = make_dataframe(
        spark, known_distances, "lat_1 double, lon_1 double, lat_2 double, lon_2 double"
    )
    assert [
        nm for (nm,) in pairs_df.select(geo.haversine_nm(*pairs_df.columns)).collect()
    ] == expected
    assert [geo.point_distance_nm(*pair) for pair in known_distances] == expected
    assert (
        geo.array_distance_nm(*np.array(list(known_distances)).T).tolist() == expected
    )


def test_in_area_matches_exact_radius_check(spark):
    circles = [
        (55, 14, 600),
        (70, 179, 900),
        (-60, -175, 1500),
        (85, 0, 700),
        (-90, 0, 300),
        (0, 0, 9000),
    ]
    points = make_random_coordinates(4000, seed=2)
    predicates = {
        f"in_{idx}": in_area(Study(center_lat=lat, center_lon=lon, radius_nm=radius))
        for idx, (lat, lon, radius) in enumerate(circles)
    }
    for row in to_records(
        make_dataframe(spark, points, "lat double, lon double").withColumns(predicates)
    ):
        assert [row[name] for name in predicates] == [
            distance_nm(row, {"lat": lat, "lon": lon}) <= radius
            for lat, lon, radius in circles
        ]


def test_assigns_containing_harbor_and_nearest_harbor_at_any_distance(spark):
    centers = make_random_coordinates(6, seed=3)
    centers.append(centers[0])
    harbors_df = make_dataframe(
        spark,
        [
            (idx, "made up", center["lat"], center["lon"], 300 * (idx + 1))
            for idx, center in enumerate(centers)
        ],
        TABLE_SCHEMAS["harbors"],
    )
    points_df = make_dataframe(
        spark,
        [*make_random_coordinates(300, seed=4), centers[0]],
        "lat double, lon double",
    )
    matched = to_records(
        with_nearest_harbor(with_harbor(points_df, harbors_df), harbors_df)
    )
    assert len(matched) == 301
    for row in matched:
        by_distance = sorted(
            (distance_nm(row, center), idx) for idx, center in enumerate(centers)
        )
        assert (row["harbor_distance_nm"], row["nearest_harbor_id"]) == pytest.approx(
            by_distance[0]
        )
        assert row["harbor_id"] == next(
            (idx for nm, idx in by_distance if nm <= 300 * (idx + 1)), None
        )
