"""Tests for the position filters and both jump filters."""

import random

import pytest
from pyspark.sql import functions as F

from closequarters.operators import recursive_gate
from closequarters.operators.cleaning import (
    clean_points,
    compute_moving_steps_in_blocks,
    expand_steps,
)
from closequarters.operators.copies import (
    COPIES_PER_BLOCK,
    deduplicate_with_counts,
    expand_duplicates,
)
from closequarters.operators.filters import filter_moving_positions
from closequarters.study import Study
from tests import brute_force
from tests.comparison import assert_same_rows, sorted_column_values, to_records
from tests.fleet import (
    ALDER,
    BIRCH,
    CENTER,
    SECONDS_PER_DAY,
    make_dataframe,
    place,
    make_report,
    make_track,
    seconds_since_midnight,
    make_parsed_reports,
)
from tests.metrics import count_shuffled_rows

# Scenario -> (input reports as (second, nautical miles north), seconds of the reports expected to pass).
GATE_SCENARIOS = {
    "a report every ten seconds keeps only the first": (
        [(0, 0), (10, 0), (20, 0), (30, 0)],
        [0],
    ),
    "thirty seconds are enough and 29 are not": (
        [(0, 0), (30, 0), (59, 0), (89, 0)],
        [0, 30, 89],
    ),
    "a jump also costs the return": ([(0, 0), (60, 20), (120, 0), (180, 0)], [0, 180]),
    "the same second is kept at any distance": ([(0, 0), (0, 40)], [0, 0]),
    "the repeats of a dropped report stay": (
        [(0, 0), (10, 0), (10, 0), (10, 0)],
        [0, 10, 10],
    ),
    "the limit is 65 knots": ([(0, 0), (360, 6.49), (720, 13.0)], [0, 360]),
    "the predecessor may lie in an earlier day": (
        [(-5 * SECONDS_PER_DAY, 0), (-10, 40), (10, 40)],
        [-5 * SECONDS_PER_DAY, -10],
    ),
}

# Raw field overrides -> whether the report passes filter_moving_positions.
FILTER_CASES = [
    ({"report_time": "01/12/2021 00:00:00"}, True),
    ({"report_time": "30/11/2021 23:59:59"}, False),
    ({"report_time": "01/01/2022 00:00:00"}, False),
    ({"mmsi": 100_000_000}, True),
    ({"mmsi": 99_999_999}, False),
    ({"mmsi": 1_000_000_000}, False),
    ({"latitude": place(49.999)[0]}, True),
    ({"latitude": place(50.001)[0]}, False),
    ({"longitude": None}, False),
    ({"sog": 1}, True),
    ({"sog": 55}, True),
    ({"sog": 0.99}, False),
    ({"sog": None}, False),
    ({"nav_status": None}, True),
    ({"nav_status": "Undefined"}, True),
    ({"nav_status": "RESERVED for later"}, False),
    ({"mobile_type": "SAR Airborne"}, True),
]


@pytest.fixture(scope="module")
def gated(spark):
    reports = [
        make_report(ALDER + i, second, place(north_nm), vessel_name=scenario)
        for i, (scenario, (fixes, _)) in enumerate(GATE_SCENARIOS.items())
        for second, north_nm in reversed(fixes)
    ]
    return to_records(
        expand_duplicates(clean_points(make_parsed_reports(spark, reports)))
    )


@pytest.mark.parametrize("scenario", GATE_SCENARIOS)
def test_jump_filter(gated, scenario):
    retained_seconds = sorted(
        seconds_since_midnight(row["event_time"])
        for row in gated
        if row["name"] == scenario
    )
    assert retained_seconds == GATE_SCENARIOS[scenario][1]


def test_filter_bounds_are_inclusive_except_period_end(spark):
    reports = [
        make_report(ALDER, 0, vessel_name=fields, **fields)
        for fields, _ in FILTER_CASES
    ]
    retained_names = {
        row["name"]
        for row in to_records(
            filter_moving_positions(make_parsed_reports(spark, reports))
        )
    }
    assert retained_names == {
        str(fields) for fields, should_pass in FILTER_CASES if should_pass
    }


def test_skewed_duplicates_expand_across_tasks_and_round_trip(spark):
    rows = [(1, 1), (2, COPIES_PER_BLOCK), (None, 30 * COPIES_PER_BLOCK + 1)]
    counts_df = make_dataframe(spark, rows, "id bigint, copies bigint")
    assert_same_rows(deduplicate_with_counts(expand_duplicates(counts_df)), counts_df)
    rows_per_task = sorted_column_values(
        expand_duplicates(counts_df).groupBy(F.spark_partition_id()).count(), "count"
    )
    assert max(rows_per_task) < sum(rows_per_task) / 3


def test_only_skewed_duplicates_are_shuffled_before_expansion(spark):
    skewed_count = 2 * COPIES_PER_BLOCK + 5
    copies = F.expr(f"if(lat = {CENTER[0]}, {skewed_count}, 2)")
    counts_df = make_parsed_reports(
        spark, make_track(ALDER, range(0, 600, 60))
    ).withColumn("copies", copies)
    steps_df = expand_steps(
        compute_moving_steps_in_blocks(expand_duplicates(counts_df, 0)),
        most_copies=COPIES_PER_BLOCK,
    )
    gap_counts_df = steps_df.groupBy(
        (F.col("dt_hours") * 3600).cast("int").alias("seconds")
    ).count()
    assert dict(gap_counts_df.collect()) == {None: 1, 0: skewed_count - 1 + 9, 60: 9}
    shuffle_counts = count_shuffled_rows(gap_counts_df._jdf.queryExecution())
    assert [
        count for keys, count in shuffle_counts.items() if keys.endswith("done")
    ] == [2]


def filter_tracks_sequentially(moving_reports, study=Study()):
    for track in brute_force.tracks(moving_reports):
        last_accepted = None
        for current in track:
            if last_accepted is None or brute_force.is_plausible_move(
                last_accepted, current, study
            ):
                gap = last_accepted and brute_force.seconds_apart(
                    last_accepted, current
                )
                speed = (
                    last_accepted
                    and brute_force.distance_nm(last_accepted, current) / gap * 3600
                )
                report_fields = {
                    name: current[name]
                    for name in ("mmsi", "event_time", "lat", "lon", "sog")
                }
                yield report_fields | {"gap_seconds": gap, "implied_speed_knots": speed}
                last_accepted = current


def test_recursive_filter_keeps_every_third_report_and_drops_only_the_jump(spark):
    reports = [
        *make_track(ALDER, range(0, 100, 10)),
        *make_track(BIRCH, [1000, 1120]),
        make_report(BIRCH, 1060, place(30)),
    ]
    retained_rows = to_records(
        recursive_gate.apply_recursive_jump_filter(make_parsed_reports(spark, reports))
    )
    assert sorted(
        seconds_since_midnight(row["event_time"]) for row in retained_rows
    ) == [0, 30, 60, 90, 1000, 1120]


@pytest.mark.parametrize("fixes_per_chunk", [7, 20_000])
def test_blockwise_recursive_filter_matches_sequential_reference(
    spark, monkeypatch, fixes_per_chunk
):
    monkeypatch.setattr(recursive_gate, "FIXES_PER_CHUNK", fixes_per_chunk)
    rng = random.Random(6)
    study = Study(radius_nm=6.0)
    reports = []
    for i in range(60):
        start = rng.randrange(-20_000, 20_000)
        origin = place(rng.uniform(-4, 4), rng.uniform(-4, 4))
        seconds = range(
            start, start + rng.randrange(100, 6000), rng.choice((6, 10, 30, 47, 400))
        )
        reports += make_track(
            ALDER if i % 12 else BIRCH,
            seconds,
            origin,
            start,
            sog=2,
            cog=rng.randrange(360),
        )
    moving_df = filter_moving_positions(
        make_parsed_reports(spark, reports + reports[:50]), study
    )
    blockwise_df = recursive_gate.apply_recursive_jump_filter(
        moving_df, study, reports_per_walk=10
    )
    assert_same_rows(
        blockwise_df, filter_tracks_sequentially(to_records(moving_df), study)
    )
