"""Tests for track analytics: interpolated closest approaches, simplification, route similarity and lanes."""

import math
import random

import numpy as np
import pytest

from closequarters.analytics.approach import interpolated_closest_approaches
from closequarters.analytics.lanes import (
    CELLS_PER_TILE,
    SPACING_CELLS,
    select_spaced_cells,
)
from closequarters.analytics.similarity import (
    HASHES_PER_SIGNATURE,
    MAX_NEIGHBORS,
    NUM_SIGNATURES,
    find_candidate_route_pairs,
)
from closequarters.analytics.voyages import voyage_points
from closequarters.operators.cleaning import clean_points
from closequarters.queries import traffic
from tests.brute_force import distance_nm
from tests.comparison import (
    sorted_column_values,
    run_sql_definition,
    group_rows,
    to_records,
)
from tests.fleet import (
    ALDER,
    BIRCH,
    CENTER,
    timestamp_at,
    place,
    make_track,
    make_parsed_reports,
    write_tables,
)


def test_interpolation_finds_closest_approach_between_sparse_reports(spark):
    reports = make_track(ALDER, [700, 1300], at_second=1000, sog=20) + make_track(
        BIRCH, [800, 1400], at_second=1000, cog=90
    )
    (approach,) = to_records(
        interpolated_closest_approaches(
            clean_points(make_parsed_reports(spark, reports), through="lon")
        )
    )
    assert approach["closest_time"] == timestamp_at(1000)
    assert approach["distance_nm"] < 1e-3


def douglas_peucker(points):
    """Simplify a polyline and return the retained points, excluding the first."""

    def distance_to_segment(point):
        nm_per_lon_degree = 60 * math.cos(math.radians(55.225))
        (x, y), (dx, dy) = (
            (
                (vertex["lon"] - points[0]["lon"]) * nm_per_lon_degree,
                (vertex["lat"] - points[0]["lat"]) * 60,
            )
            for vertex in (point, points[-1])
        )
        fraction = (
            min(max((x * dx + y * dy) / (dx * dx + dy * dy), 0), 1) if dx or dy else 0
        )
        return math.hypot(x - fraction * dx, y - fraction * dy)

    farthest_index = max(
        range(1, len(points) - 1),
        key=lambda i: round(distance_to_segment(points[i]), 9),
        default=None,
    )
    if farthest_index is None or distance_to_segment(points[farthest_index]) <= 0.05:
        return points[1:][-1:]
    return douglas_peucker(points[: farthest_index + 1]) + douglas_peucker(
        points[farthest_index:]
    )


def expected_simplified_tracks(data_dir):
    fixes = sorted(
        run_sql_definition("voyage_fixes", data_dir), key=lambda fix: fix["event_time"]
    )
    for voyage in group_rows(fixes, "mmsi", "start_time").values():
        for fix in [voyage[0], *douglas_peucker(voyage)]:
            yield {
                name: fix[name]
                for name in ("mmsi", "event_time", "start_time", "lat", "lon")
            }


def jaccard_matrix(cell_sets):
    """Compute pairwise Jaccard similarity by multiplying the sets' incidence matrix by its transpose."""
    cell_to_index = {cell: i for i, cell in enumerate(set().union(*cell_sets))}
    incidence = np.zeros((len(cell_sets), len(cell_to_index)), np.float32)
    for row, cells in zip(incidence, cell_sets):
        row[[cell_to_index[cell] for cell in cells]] = 1
    intersection_sizes = incidence @ incidence.T
    set_sizes = incidence.sum(axis=1)
    return intersection_sizes / (set_sizes[:, None] + set_sizes - intersection_sizes)


def test_candidates_per_route_are_bounded_in_dense_lane(spark):
    # Every route covers most of the same 40 cells, and one vessel accounts for a third of the routes, like a ferry.
    routes = spark.range(3000).selectExpr(
        "named_struct('mmsi', if(id % 3 = 0, -1, id), 'start_time', id) as route",
        "filter(sequence(1L, 40L), cell -> pmod(hash(id, cell), 5) > 0) as cells",
    )
    pairs = find_candidate_route_pairs(routes.withColumn("spare", routes.route)).filter(
        "route.mmsi != route_other.mmsi"
    )
    candidate_counts = sorted_column_values(pairs.groupBy("route").count(), "count")
    assert len(candidate_counts) == 3000 and max(candidate_counts) <= MAX_NEIGHBORS


def test_candidate_pairs_are_sorted_neighbors_for_each_minhash_signature(spark):
    routes = spark.range(200).selectExpr(
        "named_struct('mmsi', id, 'start_time', id) as route",
        "filter(sequence(1L, 40L), cell -> pmod(hash(id, cell), 5) > 0) as cells",
    )
    minhash_expr = (
        "array_min(transform(cells, cell -> xxhash64(signature, seed, cell)))"
    )
    signature_expr = (
        f"transform(sequence(0, {HASHES_PER_SIGNATURE - 1}), seed -> {minhash_expr})"
    )
    signature_rows = routes.selectExpr(
        f"transform(sequence(1, {NUM_SIGNATURES}), signature -> {signature_expr})",
        "route.mmsi",
    ).collect()
    expected_pairs = set()
    for signature_index in range(NUM_SIGNATURES):
        sorted_routes = sorted(
            (signatures[signature_index], mmsi) for signatures, mmsi in signature_rows
        )
        for (signature_a, mmsi_a), (signature_b, mmsi_b) in zip(
            sorted_routes, sorted_routes[1:]
        ):
            if signature_a[0] == signature_b[0]:
                expected_pairs |= {(mmsi_a, mmsi_b), (mmsi_b, mmsi_a)}
    pairs = find_candidate_route_pairs(routes.withColumn("spare", routes.route)).select(
        "route.mmsi", "route_other.mmsi"
    )
    assert sorted(map(tuple, pairs.collect())) == sorted(expected_pairs)


def test_two_crossing_routes_produce_four_lanes_and_one_junction(spark, tmp_path):
    rng, reports = random.Random(11), []
    for i in range(40):
        crossing_point = place(rng.uniform(-0.4, 0.4), rng.uniform(-0.4, 0.4))
        crossing_second = 1000 * (i // 4)
        reports += make_track(
            ALDER + i,
            range(crossing_second - 7200, crossing_second + 7201, 120),
            crossing_point,
            crossing_second,
            sog=15,
            cog=90 * (i % 4),
        )
    reports += make_track(
        ALDER + 99, range(-3000, 3000, 120), place(30, -25), sog=15, cog=60
    )
    edges = to_records(
        traffic.shipping_lane_network(
            spark, write_tables(tmp_path, ais_reports=reports)
        )
    )
    waypoints = {
        edge[f"{endpoint}_waypoint"]: {
            name: edge[f"{endpoint}_{name}"]
            for name in ("kind", "lat", "lon", "episodes")
        }
        for edge in edges
        for endpoint in ("from", "to")
    }
    waypoints_by_kind = group_rows(waypoints.values(), "kind")
    (junction,) = waypoints_by_kind["junction",]
    assert distance_nm(junction, {"lat": CENTER[0], "lon": CENTER[1]}) < 1.5
    for waypoint in waypoints.values():
        assert (
            min(
                distance_nm(waypoint, waypoint | centerline)
                for centerline in ({"lat": CENTER[0]}, {"lon": CENTER[1]})
            )
            < 0.5
        )
    assert (
        junction["episodes"]
        > sum(sorted_column_values(waypoints.values(), "episodes")) / 2
    )
    assert (
        len(waypoints_by_kind["end",])
        == len(set(sorted_column_values(edges, "lane")))
        == 4
    )
    assert {(edge["vessels"], edge["forward_share"]) for edge in edges} == {(20, 0.5)}


def test_waypoint_spacing_is_preserved_across_tile_boundaries(spark):
    # Lane density peaks exactly at the boundary between two tiles.
    boundary_x = CELLS_PER_TILE // 2
    ridge_cells = spark.range(2 * CELLS_PER_TILE).selectExpr(
        "id as x", "0L as y", f"abs(id - {boundary_x}) as sparseness"
    )
    selected_xs = sorted_column_values(select_spaced_cells(ridge_cells), "x")
    assert (
        boundary_x in selected_xs
        and SPACING_CELLS
        <= min(np.diff(selected_xs))
        <= max(np.diff(selected_xs))
        < 2 * SPACING_CELLS
    )
