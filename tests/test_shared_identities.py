"""Tests that reports sharing an MMSI are split into per-vessel tracks at a cost roughly linear in the report count."""

import random
from collections import Counter
from unittest.mock import Mock

from pyspark.sql import functions as F

from closequarters.analytics import untangle
from closequarters.operators.cleaning import POSITION_KEYS
from closequarters.operators.filters import filter_valid_positions
from closequarters.operators.parsing import parse_reports
from closequarters.sources.dataset import RAW_SCHEMA, read_table
from closequarters.study import DEFAULT_STUDY
from tests.awkward import SHARED_MMSI
from tests.brute_force import distance_nm, seconds_apart
from tests.comparison import sorted_column_values, group_rows, to_records
from tests.fleet import ALDER, make_dataframe, place, make_report, make_track


def run_identity_split(spark, reports):
    parsed_df = parse_reports(
        make_dataframe(spark, reports, RAW_SCHEMA), keep=["callsign"]
    )
    return to_records(untangle.split_shared_identities(parsed_df))


def test_separates_crossing_vessels_with_shared_mmsi(spark):
    # Each vessel's unique speed is its ground-truth label. The tracks cross at midnight, on a tile boundary.
    reports = [
        *make_track(SHARED_MMSI, range(-2400, 2400, 30), sog=8, cog=0),
        *make_track(SHARED_MMSI, range(-2390, 2400, 30), at_second=15, sog=9, cog=90),
        *make_track(
            SHARED_MMSI, range(-2380, -1000, 30), place(20), sog=5, callsign="XX1"
        ),
        *make_track(
            SHARED_MMSI, range(9000, 9900, 30), place(20), sog=5, callsign="XX1"
        ),
        *make_track(SHARED_MMSI, range(-2000, 6000, 400), place(0, -30), sog=25),
        make_report(SHARED_MMSI, 100, place(-30), sog=3),
        *make_track(ALDER, range(0, 900, 30)),
    ]
    actual = run_identity_split(spark, reports + reports[:5])
    assert {(row["sog"], row["track_no"]) for row in actual} == {
        (8, 1),
        (9, 2),
        (5, 3),
        (25, 4),
        (3, None),
    }
    assert sum(row["reports"] for row in actual) == len(reports) + 5 - 30


def test_sole_vessel_without_callsign_keeps_one_track(spark):
    reports = make_track(
        SHARED_MMSI, range(0, 900, 30), place(20), sog=5, callsign="XX1"
    )
    reports += make_track(SHARED_MMSI, range(10, 900, 30)) + make_track(
        SHARED_MMSI, range(50_000, 50_900, 30), place(-30), 50_000
    )
    actual = run_identity_split(spark, reports)
    assert {(row["sog"], row["track_no"], row["callsign"]) for row in actual} == {
        (5, 1, "XX1"),
        (10, 2, None),
    }


def test_vessels_without_callsigns_keep_their_tracks_when_resuming_from_last_position(
    spark,
):
    reports = []
    for idx in range(40):
        berth = place(idx // 8 * 9 - 20, idx % 8 * 7 - 25)
        sog = 4 + idx / 10
        reports += make_track(
            SHARED_MMSI, range(idx - 3600, idx + 1, 60), berth, idx, sog, cog=9 * idx
        )
        reports += make_track(
            SHARED_MMSI,
            range(idx + 40_000, idx + 43_600, 60),
            berth,
            idx + 40_000,
            sog,
            cog=45,
        )
    tracks = {
        (row["sog"], row["track_no"]) for row in run_identity_split(spark, reports)
    }
    assert tracks == {(4 + idx / 10, idx + 1) for idx in range(40)}


def test_vessel_keeps_one_track_across_many_trips(spark):
    reports_df = spark.range(4 * 10_002).selectExpr(
        f"{SHARED_MMSI}L as mmsi",
        "timestamp_seconds(id div 4 * 7200 + id % 4 * 60) as event_time",
        "55D + id div 4 % 5 / 10 as lat",
        "14D as lon",
        "0D as sog",
        "0D as cog",
        "'' as name",
        "'' as mobile_type",
        "if(id < 4, 'XX1', 'XX2') as callsign",
    )
    track_counts_df = (
        untangle.split_shared_identities(reports_df)
        .groupBy("callsign", "track_no")
        .count()
    )
    assert sorted(track_counts_df.collect()) == [("XX1", 1, 4), ("XX2", 2, 4 * 10_001)]


def make_colocated_positions(vessel_count):
    """Generate positions for vessels that are all in the same area during the same time window."""
    rng = random.Random(vessel_count)
    offsets = [
        (rng.uniform(-40, 40), rng.uniform(-40, 40)) for _ in range(vessel_count)
    ]
    return [
        (
            second,
            *place(north + second / 600, east),
            6.0,
            0.0,
            None,
            second * vessel_count + idx,
            True,
        )
        for second in range(0, 1800, 60)
        for idx, (north, east) in enumerate(offsets)
    ]


def test_comparisons_scale_roughly_linearly_with_vessel_count(monkeypatch):
    def count_comparisons(vessel_count):
        monkeypatch.setattr(untangle, "_miss_nm", spy := Mock(wraps=original_miss_nm))
        tracklets = {
            tracklet
            for _, tracklet, _ in untangle.follow(
                DEFAULT_STUDY, make_colocated_positions(vessel_count)
            )
        }
        assert len(tracklets) > 0.98 * vessel_count
        return spy.call_count

    original_miss_nm = untangle._miss_nm
    assert count_comparisons(1000) < min(2.8 * count_comparisons(500), 3 * 30 * 1000)


def test_single_mmsi_time_window_is_partitioned_across_many_tiles(spark):
    rows = [(SHARED_MMSI, *position[:3]) for position in make_colocated_positions(300)]
    tiled_df = untangle.replicate_to_tiles(
        make_dataframe(
            spark, rows, "mmsi bigint, second bigint, lat double, lon double"
        )
    )
    tile_counts = to_records(
        tiled_df.groupBy("cell").agg(
            F.count("*").alias("rows"), F.count_if("is_own").alias("own")
        )
    )
    assert (
        sum(sorted_column_values(tile_counts, "own")) == len(rows)
        and max(sorted_column_values(tile_counts, "rows")) < len(rows) / 6
    )


def test_tracks_have_high_purity_and_low_fragmentation_with_callsigns_held_out(
    spark, large_sample_dir
):
    valid_df = filter_valid_positions(
        parse_reports(
            read_table(spark, large_sample_dir, "ais_reports"), keep=["callsign"]
        )
    )
    tracks_df = untangle.split_shared_identities(
        valid_df.withColumn("callsign", F.lit("Unknown"))
    ).drop("callsign")
    held_out_df = valid_df.filter("callsign not in ('', 'Unknown')").select(
        *POSITION_KEYS, "callsign"
    )
    labeled_rows = to_records(
        tracks_df.filter("track_no is not null")
        .join(held_out_df, list(POSITION_KEYS))
        .orderBy("event_time")
    )
    callsign_counts = [
        Counter(sorted_column_values(track, "callsign"))
        for track in group_rows(labeled_rows, "mmsi", "track_no").values()
    ]
    assert sum(max(counts.values()) for counts in callsign_counts) > 0.95 * len(
        labeled_rows
    )
    # Motion alone cannot re-identify a vessel that reappears miles away after a reporting gap, so allow one track per trip.
    rows_per_vessel = group_rows(labeled_rows, "mmsi", "callsign").values()
    trip_count = sum(
        1 + sum(seconds_apart(*pair) > 1800 for pair in zip(rows, rows[1:]))
        for rows in rows_per_vessel
    )
    assert sum(map(len, callsign_counts)) <= 1.05 * trip_count
