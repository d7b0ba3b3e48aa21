"""Tests that the proximity join and the searches built on it match a brute-force pairwise comparison."""

import random

import pytest
from pyspark.sql import functions as F

from closequarters.operators import grid, proximity
from closequarters.operators.candidates import (
    CANDIDATE_COLUMNS,
    prune_points_for_top_candidates,
    find_candidates,
    rank_closest,
    count_candidates_by_period,
    top_candidates,
)
from closequarters.operators.cleaning import FIX_SCHEMA, clean_points
from closequarters.operators.nearest import find_nearest_vessels
from closequarters.operators.proximity import close_pairs
from closequarters.sources.workspace import stage
from closequarters.study import Study
from tests import brute_force
from tests.comparison import assert_same_rows, sorted_column_values, to_records
from tests.fleet import (
    ALDER,
    BIRCH,
    CEDAR,
    CENTER,
    timestamp_at,
    make_dataframe,
    place,
    make_report,
    make_parsed_reports,
)

POINT_SCHEMA = f"id bigint, {FIX_SCHEMA}, copies bigint"


def make_random_points(count, spread_nm, spread_seconds, origins=(CENTER,), seed=0):
    """Generate random points around each origin, skewed so that about a third belong to one vessel."""
    rng = random.Random(seed)
    points = []
    for idx in range(count):
        north = rng.uniform(-spread_nm, spread_nm)
        east = rng.uniform(-spread_nm, spread_nm)
        lat, lon = place(north, east, origins[idx % len(origins)])
        mmsi = ALDER if rng.random() < 1 / 3 else ALDER + rng.randrange(40)
        event_time = timestamp_at(rng.randint(-spread_seconds, spread_seconds))
        points.append(
            {
                "id": idx,
                "mmsi": mmsi,
                "event_time": event_time,
                "lat": min(lat, 90),
                "lon": lon,
                "copies": 1,
            }
        )
    return points


def collect_id_pairs(pairs_df):
    return sorted(
        (row["id_a"], row["id_b"])
        for row in to_records(pairs_df.select("id_a", "id_b"))
    )


def expected_id_pairs(points, max_nm, max_seconds):
    pairs = brute_force.close_pairs(points, max_nm, max_seconds)
    return sorted((a["id"], b["id"]) for a, b in pairs if a["mmsi"] < b["mmsi"])


@pytest.mark.parametrize(
    ("max_nm", "max_seconds", "sizes"),
    [
        (0.25, 60, {}),
        (1.5, 300, {}),
        (2.0, 0, {}),
        (0.9, 150, {"cell_degrees": 0.001, "bucket_seconds": 7}),
        (0.25, 60, {"cell_degrees": 5.0, "bucket_seconds": 100_000}),
    ],
)
def test_finds_each_close_pair_exactly_once_at_any_location(
    spark, max_nm, max_seconds, sizes
):
    points = make_random_points(
        900,
        1.0,
        200,
        [CENTER, (0, 0), (-16, 180), (78.3, -90), (89.995, 0), (-89.98, 45)],
    )
    actual = collect_id_pairs(
        close_pairs(
            make_dataframe(spark, points, POINT_SCHEMA), max_nm, max_seconds, **sizes
        )
    )
    assert actual == expected_id_pairs(points, max_nm, max_seconds) != []


def test_skewed_cell_is_sharded_across_partitions_without_losing_pairs(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(grid, "ROWS_PER_SHARD", 60)
    monkeypatch.setattr(grid, "CENSUS_SHARE", 0.5)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    points = [
        point | {"event_time": timestamp_at(100)}
        for point in make_random_points(500, 0.001, 0)
    ]
    pairs_df = stage(
        close_pairs(make_dataframe(spark, points, POINT_SCHEMA), 0.25, 60).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert collect_id_pairs(pairs_df) == expected_id_pairs(points, 0.25, 60)
    pairs_per_task = sorted_column_values(pairs_df.groupBy("task").count(), "count")
    assert max(pairs_per_task) < sum(pairs_per_task) / 3


def test_query_points_find_all_neighbors_in_dense_and_sparse_cells(spark, monkeypatch):
    monkeypatch.setattr(grid, "ROWS_PER_SHARD", 20)
    monkeypatch.setattr(grid, "CENSUS_SHARE", 0.5)
    points = make_random_points(500, 1.0, 200)
    points_df = make_dataframe(spark, points, POINT_SCHEMA)
    expected = sorted(
        (a["id"], b["id"])
        for a, b in brute_force.close_pairs(points, 0.25, 60)
        if a["id"] < 200
    )
    assert (
        collect_id_pairs(
            close_pairs(points_df, 0.25, 60, seekers=points_df.filter("id < 200"))
        )
        == expected
    )


def test_candidate_contains_both_reports_and_their_midpoint(spark):
    reports = [
        make_report(
            BIRCH,
            -31,
            (55.226, 14.247),
            vessel_name="BIRCH",
            sog=7.5,
            cog=None,
            length_m=30,
        ),
        make_report(ALDER, 20, (55.224, 14.245), cog=90),
        make_report(CEDAR, 81, (55.224, 14.245)),
    ]
    candidates_df = find_candidates(
        stage(clean_points(make_parsed_reports(spark, reports)))
    ).select(*CANDIDATE_COLUMNS)
    assert_same_rows(
        candidates_df,
        [
            {
                "mmsi_a": ALDER,
                "mmsi_b": BIRCH,
                "name_a": "",
                "name_b": "BIRCH",
                "time_a": timestamp_at(20),
                "time_b": timestamp_at(-31),
                "collision_time": timestamp_at(-6),
                "lat_a": 55.224,
                "lon_a": 14.245,
                "lat_b": 55.226,
                "lon_b": 14.247,
                "collision_lat": 55.225,
                "collision_lon": 14.246,
                "sog_a": 10.0,
                "sog_b": 7.5,
                "cog_a": 90.0,
                "cog_b": None,
                "length_m_a": None,
                "length_m_b": 30.0,
                "time_delta_seconds": 51,
                "distance_nm": brute_force.distance_nm(
                    {"lat": 55.224, "lon": 14.245}, {"lat": 55.226, "lon": 14.247}
                ),
            }
        ],
    )


def test_duplicate_candidates_fill_top_n_without_exploding_all_copies(spark):
    rows = [
        (1, ALDER, timestamp_at(0), *CENTER, 10**6),
        (2, BIRCH, timestamp_at(0), *place(0.1), 10**6),
    ]
    rows += [
        (3, ALDER, timestamp_at(900), *CENTER, 1),
        (4, CEDAR, timestamp_at(900), *place(0.05), 2),
    ]
    top_rows = to_records(
        rank_closest(find_candidates(make_dataframe(spark, rows, POINT_SCHEMA)), 4)
    )
    assert {row["encounter_rank"]: row["mmsi_b"] for row in top_rows} == {
        1: CEDAR,
        2: CEDAR,
        3: BIRCH,
        4: BIRCH,
    }


def test_single_hotspot_marks_traffic_as_crowded(spark):
    sparse_points = make_random_points(3000, 30.0, 600)
    assert not proximity.density(
        make_dataframe(spark, sparse_points, POINT_SCHEMA), 0.25, 60
    ).is_crowded
    assert proximity.density(
        make_dataframe(
            spark, sparse_points + make_random_points(1500, 0.01, 0), POINT_SCHEMA
        ),
        0.25,
        60,
    ).is_crowded


@pytest.mark.parametrize("length", [25, 2000])
def test_top_candidates_match_full_ranking_in_dense_traffic(spark, monkeypatch, length):
    # Round the coordinates to create many distance ties, including at the top-N cutoff.
    points = [
        point | {"lat": round(point["lat"], 3), "lon": round(point["lon"], 3)}
        for point in make_random_points(900, 0.2, 100)
    ]
    points = make_dataframe(spark, points, POINT_SCHEMA).drop("id")
    study = Study(top_candidates=length)
    assert proximity.density(points, 0.25, 60).is_crowded
    assert_same_rows(
        top_candidates(points, study),
        rank_closest(find_candidates(points, study), length),
    )


@pytest.mark.parametrize(
    ("length", "max_seconds"), [(0, 60), (3, 60), (25, 200), (2000, 60)]
)
def test_period_counts_cover_all_candidates_and_pruning_preserves_top_n(
    spark, length, max_seconds
):
    # Round the coordinates so that many periods tie on minimum distance.
    rows = [
        point | {"lat": round(point["lat"], 3), "lon": round(point["lon"], 3)}
        for point in make_random_points(600, 0.2, 9000)
    ]
    points_df = make_dataframe(spark, rows, POINT_SCHEMA).drop("id")
    study = Study(top_candidates=length, max_time_delta_seconds=max_seconds)
    period_counts_df = stage(count_candidates_by_period(points_df, study))
    assert sum(sorted_column_values(period_counts_df, "candidates")) == len(
        expected_id_pairs(rows, 0.25, max_seconds)
    )
    top_df = top_candidates(
        stage(prune_points_for_top_candidates(points_df, period_counts_df, study)),
        study,
    )
    assert_same_rows(top_df, rank_closest(find_candidates(points_df, study), length))


@pytest.mark.parametrize("crowded_from", [10, 10**6])
def test_nearest_vessel_matches_brute_force_with_fixed_or_expanding_radius(
    spark, monkeypatch, crowded_from
):
    monkeypatch.setattr(proximity, "CROWDED_CELL_POINTS", crowded_from)
    points = make_random_points(500, 0.5, 100) + make_random_points(
        200, 6.0, 300, seed=1
    )
    neighbors = {id(point): [] for point in points}
    for a, b in brute_force.close_pairs(points, 1.0, 60):
        neighbors[id(a)].append(
            (brute_force.distance_nm(a, b), brute_force.seconds_apart(a, b), b["mmsi"])
        )
    expected = [
        {name: point[name] for name in ("mmsi", "event_time", "lat", "lon")}
        | dict(
            zip(
                ("distance_nm", "time_delta_seconds", "nearest_mmsi"),
                min(neighbors[id(point)], default=[None] * 3),
            )
        )
        for point in points
    ]
    assert_same_rows(
        find_nearest_vessels(make_dataframe(spark, points, POINT_SCHEMA)), expected
    )
