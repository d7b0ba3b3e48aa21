"""Small scenarios with expected results calculated by hand, independently of both the jobs and their SQL.

Unless stated otherwise, vessels travel at 12 knots (0.2 nautical miles per minute) and report every minute.
"""

import math
from functools import partial

import pytest

from closequarters.queries import detection, encounters, quality, traffic
from tests.comparison import to_records
from tests.fleet import (
    ALDER,
    BIRCH,
    CEDAR,
    CENTER,
    DAMSON,
    MIDNIGHT,
    timestamp_at,
    place,
    make_report,
    make_track,
    write_tables,
)

TWENTY_MINUTES = range(-600, 601, 60)
approx = partial(pytest.approx, abs=2e-3)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the given reports and returns selected columns as sorted tuples."""

    def run_query(query, reports, columns, **tables):
        rows = to_records(
            query(spark, write_tables(tmp_path, ais_reports=reports, **tables))
        )
        return sorted(tuple(row[name] for name in columns.split()) for row in rows)

    return run_query


def make_passing_track(mmsi, position=CENTER, cog=0, seconds=TWENTY_MINUTES, **fields):
    """Build reports for a vessel that passes through `position` at second 0."""
    return make_track(mmsi, seconds, position, sog=12, cog=cog, **fields)


def make_stationary_track(mmsi, seconds, position, sog=0):
    return [make_report(mmsi, second, position, sog=sog) for second in seconds]


def head_on():
    """Build two tracks that converge at 0.4 NM per minute and pass 0.1 NM abeam at second 0."""
    return make_passing_track(ALDER) + make_passing_track(BIRCH, place(0, 0.1), cog=180)


def test_encounter_summary(spark, tmp_path):
    reports = [
        make_report(ALDER, -300, place(-1), vessel_name="ALDER"),
        make_report(ALDER, 0),
        make_report(BIRCH, 21, (55.2255, 14.245)),
        make_report(CEDAR, 70, place(0.2)),
        make_report(CEDAR, 80, CENTER),
        make_report(DAMSON, 0, CENTER, sog=0.5),
    ]
    (summary,) = to_records(
        detection.encounter_summary(spark, write_tables(tmp_path, ais_reports=reports))
    )
    parameters = summary.pop("parameters")
    # 0.0005 degrees of latitude is 0.03002 NM. Cedar's second report is too soon after its first; Damson is stationary.
    assert summary == {
        "mmsi_a": ALDER,
        "name_a": "ALDER",
        "mmsi_b": BIRCH,
        "name_b": "Unknown",
        "collision_time": timestamp_at(10),
        "collision_latitude": pytest.approx(55.22525, abs=1e-9),
        "collision_longitude": 14.245,
        "distance_nm": pytest.approx(0.03002, abs=1e-5),
        "distance_meters": pytest.approx(55.6, abs=0.01),
        "time_delta_seconds": 21,
        "likely_physical_collision": True,
        "clean_points_processed": 4,
        "candidate_pairs_reported": 2,
    }
    assert {
        "radius_nm": 50,
        "max_candidate_distance_nm": 0.25,
        "top_candidates": 100,
    }.items() <= parameters.items()


def test_verified_encounters(answer):
    def make_crossing_tracks(pair_index, **kwargs):
        return make_passing_track(
            ALDER + pair_index, place(10 * pair_index)
        ) + make_passing_track(
            ALDER + 100 + pair_index, place(10 * pair_index), cog=90, **kwargs
        )

    reports = [
        *make_crossing_tracks(0),
        *make_crossing_tracks(1, seconds=range(0, 601, 60)),
        *make_crossing_tracks(2, seconds=range(-600, 1, 60)),
        *make_crossing_tracks(3),
        make_report(ALDER + 3, 330, place(-20)),
        make_report(ALDER + 4, 0, place(40)),
        make_report(ALDER + 104, 0, place(40.1)),
    ]
    columns = "mmsi_a moving_before moving_after jump_free converging verified"
    assert answer(encounters.verify_encounters, reports, columns) == [
        (ALDER, True, True, True, True, True),
        (ALDER + 1, False, True, True, True, False),
        (ALDER + 2, True, False, True, True, False),
        (ALDER + 3, True, True, False, True, False),
        (ALDER + 4, False, False, True, False, False),
    ]


def test_collision_course_warnings(answer):
    # Three minutes before passing, Alder and Birch are over 1 NM apart. Cedar and Damson will pass 0.3 NM apart.
    safe_pass_reports = make_passing_track(CEDAR, place(20)) + make_passing_track(
        DAMSON, place(20, 0.3), cog=180
    )
    columns = "minute_start mmsi_a range_nm approach_seconds approach_nm"
    assert answer(
        encounters.collision_course_warnings, head_on() + safe_pass_reports, columns
    ) == [
        (
            timestamp_at(-120),
            ALDER,
            approx(math.hypot(0.8, 0.1)),
            pytest.approx(120, abs=0.2),
            approx(0.1),
        ),
        (
            timestamp_at(-60),
            ALDER,
            approx(math.hypot(0.4, 0.1)),
            pytest.approx(60, abs=0.2),
            approx(0.1),
        ),
    ]


def test_warning_lead_times(answer):
    # The first warning comes from the one-minute window that ends 60 seconds before the pass.
    no_warning_reports = [
        make_report(CEDAR, 0, place(20)),
        make_report(DAMSON, 0, place(20.1)),
    ]
    columns = "mmsi_a collision_time warnings lead_seconds"
    assert answer(
        encounters.warning_lead_times, head_on() + no_warning_reports, columns
    ) == [
        (ALDER, MIDNIGHT, 2, 60),
        (CEDAR, MIDNIGHT, 0, None),
    ]


def test_evasive_maneuvers(answer):
    stopping_track = make_track(
        BIRCH, range(-600, -360, 60), place(0, -0.2), -360, 12, 90
    )
    stopping_track += make_stationary_track(
        BIRCH, range(-360, -59, 60), place(0, -0.2)
    ) + make_passing_track(BIRCH, cog=90, seconds=[0])
    turning_track = make_track(CEDAR, range(-600, -180, 60), place(19.4), -180, 12, 330)
    turning_track += make_passing_track(CEDAR, place(20), 0, range(-180, 1, 60))
    # The earlier report with Damson's MMSI is too far away to come from the same vessel.
    no_history_track = [
        make_report(DAMSON, -590, place(-20), cog=180),
        *make_passing_track(DAMSON, place(20), 90, [0]) * 2,
    ]
    reports = (
        make_passing_track(ALDER) + stopping_track + turning_track + no_history_track
    )
    assert answer(
        encounters.evasive_maneuvers,
        reports,
        "mmsi greatest_turn least_speed_kept took_action",
    ) == [
        (ALDER, 0, 1, False),
        (BIRCH, 0, 0, True),
        (CEDAR, 30, 1, True),
        (DAMSON, None, None, None),
    ]


def test_stationary_vessel_passes(answer):
    reports = make_passing_track(ALDER) + make_stationary_track(
        BIRCH, TWENTY_MINUTES, place(0.4, 0.15), sog=0.3
    )
    reports += make_stationary_track(
        CEDAR, TWENTY_MINUTES, place(0.4, 0.26)
    ) + make_stationary_track(DAMSON, TWENTY_MINUTES, place(-1, 0.1))
    harbors = [(1, "Made-up Haven", *place(-1, 0.2), 0.15)]
    columns = "moving_mmsi still_mmsi event_time sog distance_nm"
    actual = answer(
        encounters.passes_of_still_vessels, reports, columns, harbors=harbors
    )
    assert actual == [(ALDER, BIRCH, timestamp_at(120), 12, approx(0.15))]


def test_encounter_geometry(answer):
    course_pairs = [(350, 35), (0, 90), (5, 175), (10, 190), (0, 360)]
    reports = [
        make_report(
            ALDER + 100 * side + pair_index,
            0,
            place(5 * pair_index),
            sog=(3, 4)[side],
            cog=cog,
        )
        for pair_index, pair in enumerate(course_pairs)
        for side, cog in enumerate(pair)
    ]
    # By the law of cosines, the relative speed is sqrt(25 - 24 * cos(course_difference)).
    columns = "mmsi_a course_difference situation relative_speed_knots"
    assert answer(encounters.encounter_geometry, reports, columns) == [
        (ALDER, 45, "same_way", approx(2.834)),
        (ALDER + 1, 90, "crossing", approx(5)),
        (ALDER + 2, 170, "head_on", approx(6.974)),
        (ALDER + 3, 180, "head_on", approx(7)),
        (ALDER + 4, None, "unknown", None),
    ]


def test_vessel_stops(answer):
    reports = [
        *make_stationary_track(ALDER, [0, 600], CENTER),
        make_report(ALDER, 300, sog=102.3),
        make_report(ALDER, 660, sog=1),
        *make_stationary_track(ALDER, [700, 1299], CENTER),
        make_report(ALDER, 1300),
        *make_stationary_track(BIRCH, [0, 0, 1800, 3601, 4201], place(5), sog=0.9),
    ]
    harbors = [
        (2, "Made-up Outer Haven", *place(0.5), 2.0),
        (9, "Made-up Inner Haven", *place(0.1), 0.2),
    ]
    assert answer(
        traffic.vessel_stops,
        reports,
        "mmsi start_time end_time reports harbor_id",
        harbors=harbors,
    ) == [
        (ALDER, timestamp_at(0), timestamp_at(600), 2, 9),
        (BIRCH, timestamp_at(0), timestamp_at(1800), 2, None),
        (BIRCH, timestamp_at(3601), timestamp_at(4201), 2, None),
    ]


def test_area_visits(answer):
    north_nm_by_second = {0: 51, 1800: 49, 3600: 48, 5401: 49, 5500: 51, 7301: 49}
    reports = [
        make_report(ALDER, second, place(north_nm), sog=0)
        for second, north_nm in north_nm_by_second.items()
    ]
    assert answer(
        traffic.area_visits,
        reports * 2,
        "first_inside last_inside reports seen_entering seen_leaving",
    ) == [
        (timestamp_at(1800), timestamp_at(3600), 2, True, False),
        (timestamp_at(5401), timestamp_at(5401), 1, False, True),
        (timestamp_at(7301), timestamp_at(7301), 1, False, False),
    ]


def test_reporting_gaps(answer):
    # Only the second gap both exceeds the threshold and starts while the vessel is moving inside the area.
    reports = [
        make_report(ALDER, 0),
        make_report(ALDER, 1800, place(5)),
        make_report(ALDER, 3601, place(60)),
        make_report(ALDER, 9000, sog=0),
        make_report(ALDER, 20_000),
    ]
    assert answer(
        quality.reporting_gaps, reports * 2, "gap_start gap_end gap_seconds distance_nm"
    ) == [
        (timestamp_at(1800), timestamp_at(3601), 1801, approx(55)),
    ]


def test_hotspot_regions(answer):
    # The mean is 2.2 episodes per cell, so the two single-episode cells do not connect the regions.
    episodes_per_cell = {
        (2760, 710): 3,
        (2761, 711): 3,
        (2761, 712): 1,
        (2760, 712): 1,
        (2761, 713): 3,
    }
    positions = [
        (0.02 * lat_cell + 0.01, 0.02 * lon_cell + 0.01)
        for (lat_cell, lon_cell), count in episodes_per_cell.items()
        for _ in range(count)
    ]
    reports = [
        make_report(mmsi, 3600 * i, position)
        for i, position in enumerate(positions)
        for mmsi in (ALDER, BIRCH)
    ]
    columns = (
        "lat_cell lon_cell region_lat_cell region_lon_cell region_cells region_episodes"
    )
    assert answer(encounters.hotspot_regions, reports, columns) == [
        (2760, 710, 2760, 710, 2, 6),
        (2761, 711, 2760, 710, 2, 6),
        (2761, 713, 2761, 713, 1, 3),
    ]


def test_contact_witnesses(answer):
    contact_reports = [
        make_report(mmsi, second) for mmsi in (ALDER, BIRCH) for second in (0, 9000)
    ]
    witness_reports = make_stationary_track(
        CEDAR, [-600], place(1.9)
    ) + make_stationary_track(DAMSON, [300, 200, 200], place(0, -1))
    witness_reports += make_stationary_track(DAMSON, [0], place(1.5))
    out_of_range_reports = make_stationary_track(
        DAMSON + 1, [601], CENTER
    ) + make_stationary_track(DAMSON + 2, [0], place(2.1))
    columns = "collision_time witness_count witnesses nearest_time nearest_distance_nm"
    assert answer(
        encounters.contact_witnesses,
        contact_reports + witness_reports + out_of_range_reports,
        columns,
    ) == [
        (timestamp_at(0), 2, [DAMSON, CEDAR], timestamp_at(200), approx(1)),
        (timestamp_at(9000), 0, [], None, None),
    ]


def test_collision_rule_scorecard(answer):
    # Alder and Birch keep moving, so their encounter is verified. Cedar and Damson stop reporting after both of theirs.
    reports = make_passing_track(ALDER) + make_passing_track(BIRCH, cog=90)
    reports += [
        make_report(mmsi, second, place(20))
        for mmsi in (CEDAR, DAMSON)
        for second in (0, 9000)
    ]
    reviews = [
        (1, str(BIRCH), f" {ALDER}.0", timestamp_at(0), "routine"),
        (2, str(CEDAR), str(DAMSON), timestamp_at(600), "contact"),
        (3, str(CEDAR), str(DAMSON), timestamp_at(-601), "contact"),
        (4, str(CEDAR), str(DAMSON), timestamp_at(9000), None),
        (5, None, str(ALDER), timestamp_at(0), "near_miss"),
    ]
    columns = (
        "rule_name flagged_episodes unreviewed_episodes true_positives false_positives false_negatives true_negatives "
        "precision_score recall_score"
    )
    assert answer(
        encounters.collision_rule_scorecard, reports, columns, encounter_reviews=reviews
    ) == [
        ("both_slowed", 2, 1, 1, 0, 1, 2, 1, 0.5),
        ("distance", 3, 1, 1, 1, 1, 1, 0.5, 0.5),
        ("verified", 1, 0, 0, 1, 2, 1, 0, 0),
    ]


def test_harbor_route_traffic(answer):
    def make_passage_reports(mmsi, at_sea_seconds, arrival_second):
        harbor_reports = make_stationary_track(
            mmsi, [-600, 0], place(-5)
        ) + make_stationary_track(
            mmsi, [arrival_second, arrival_second + 600], place(5)
        )
        return harbor_reports + [make_report(mmsi, second) for second in at_sea_seconds]

    # Alder and Birch have an encounter en route. Cedar has a reporting gap and later makes the return passage.
    reports = (
        make_passage_reports(ALDER, [1000], 2000)
        + make_passage_reports(BIRCH, [1000, 2800], 3001)
        + make_passage_reports(CEDAR, [1801], 3000)
    )
    reports += [
        make_report(CEDAR, 4000),
        *make_stationary_track(CEDAR, [5000, 5600], place(-5)),
    ]
    harbors = [
        (1, "Made-up South Haven", *place(-5), 1.0),
        (2, "Made-up North Haven", *place(5), 1.0),
    ]
    columns = "from_harbor_id to_harbor_id passages vessels tracked_passages median_seconds episodes contacts"
    assert answer(traffic.harbor_route_traffic, reports, columns, harbors=harbors) == [
        (1, 2, 3, 3, 2, 2500.5, 1, 1),
        (2, 1, 1, 1, 1, 1400, 0, 0),
    ]
