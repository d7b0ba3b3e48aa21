"""Tests for outputs derived from episodes: multi-vessel incidents and contact triage."""

import random
from itertools import combinations

from closequarters.analytics.networks import multi_vessel_incidents
from closequarters.queries import encounters
from tests.brute_force import distance_nm
from tests.comparison import assert_same_rows, to_records, run_sql
from tests.fleet import (
    ALDER,
    timestamp_at,
    make_dataframe,
    place,
    make_report,
    make_track,
    write_tables,
)


def make_random_episodes(count):
    rng = random.Random(12)
    for start in rng.sample(range(-3000, 3000, 10), count):
        mmsi_a, mmsi_b = sorted(rng.sample(range(ALDER, ALDER + 9), 2))
        spread_nm = rng.choice((0.2, 3))
        lat, lon = place(rng.uniform(0, spread_nm), rng.uniform(0, spread_nm))
        end = start + rng.choice((0, 10, 30, 60, 60, 700))
        yield {
            "mmsi_a": mmsi_a,
            "mmsi_b": mmsi_b,
            "start_time": timestamp_at(start),
            "end_time": timestamp_at(end),
            "lat": lat,
            "lon": lon,
        }


def test_incidents_match_brute_force_pairwise_linking(spark):
    episodes = sorted(
        make_random_episodes(450), key=lambda episode: episode["start_time"]
    )
    components = [frozenset([idx]) for idx in range(len(episodes))]
    for (i, a), (j, b) in combinations(enumerate(episodes), 2):
        shared_vessels = {a["mmsi_a"], a["mmsi_b"]} & {b["mmsi_a"], b["mmsi_b"]}
        if (
            shared_vessels
            and b["start_time"] <= a["end_time"]
            and distance_nm(a, b) <= 1
        ):
            merged = components[i] | components[j]
            components = [
                merged if idx in merged else component
                for idx, component in enumerate(components)
            ]
    incidents = [
        {name: members[0][name] for name in ("start_time", "mmsi_a", "mmsi_b")}
        | {
            "end_time": max(episode["end_time"] for episode in members),
            "episodes": len(members),
            "min_distance_nm": 0.1,
        }
        | {
            "vessels": sorted(
                {episode[side] for episode in members for side in ("mmsi_a", "mmsi_b")}
            )
        }
        for members in (
            [episodes[idx] for idx in sorted(component)]
            for component in set(components)
        )
    ]
    schema = "mmsi_a bigint, mmsi_b bigint, start_time timestamp, end_time timestamp, lat double, lon double"
    episodes_df = make_dataframe(spark, episodes, schema)
    actual_df = multi_vessel_incidents(
        episodes_df.selectExpr(
            "*", "lat collision_lat", "lon collision_lon", "0.1D distance_nm"
        )
    )
    assert_same_rows(
        actual_df, [incident for incident in incidents if len(incident["vessels"]) >= 3]
    )


def test_triage_assigns_first_matching_assessment(spark, tmp_path):
    until_contact = range(-600, 1, 60)
    full_window = range(-600, 601, 60)

    def make_encounter(idx, other_seconds, other_course):
        location = place(10 * idx)
        return make_track(ALDER + idx, full_window, location) + make_track(
            ALDER + 100 + idx, other_seconds, location, cog=other_course
        )

    stopped_reports = [
        make_report(ALDER + 103, second, place(30), sog=0.2) for second in (60, 120)
    ]
    reports = [
        *make_encounter(0, until_contact, 90),
        *make_encounter(1, full_window, 0),
        *make_encounter(2, full_window, 90),
        *make_encounter(3, until_contact, 90),
        *stopped_reports,
        *make_encounter(4, until_contact, 90),
    ]
    data_dir = write_tables(
        tmp_path, ais_reports=reports, harbors=[(1, "Made-up Haven", *place(), 1.0)]
    )
    contacts = to_records(encounters.contact_triage(spark, data_dir))
    assert {row["mmsi_a"] - ALDER: row["assessment"] for row in contacts} == {
        0: "in_harbor",
        1: "in_company",
        2: "sailed_on",
        3: "suspected_collision",
        4: "suspected_collision",
    }


def test_triage_flags_few_contacts_with_high_recall(spark, large_sample_dir):
    confirmed = to_records(
        run_sql(
            "select * from encounter_reviews where verdict = 'contact'",
            large_sample_dir,
        )
    )

    def is_confirmed(contact):
        return any(
            {review["mmsi_one"], review["mmsi_two"]}
            == {str(contact["mmsi_a"]), str(contact["mmsi_b"])}
            and abs(review["case_time"] - contact["collision_time"]).total_seconds()
            < 3600
            for review in confirmed
            if review["case_time"]
        )

    contacts = to_records(encounters.contact_triage(spark, large_sample_dir))
    suspected = [row for row in contacts if row["assessment"] == "suspected_collision"]
    assert len(suspected) < 0.1 * len(contacts)
    assert sum(map(is_confirmed, suspected)) > 0.8 * sum(map(is_confirmed, contacts))
