"""Tests that operators that split hot keys across tasks match the result of a single sort per key."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from closequarters.operators.components import with_connected_component
from closequarters.operators.ranks import get_values_at_ranks
from closequarters.operators.scans import scan_groups
from closequarters.operators.sequences import (
    with_row_number,
    sessionize,
    aggregate_state_runs,
    with_adjacent_rows,
    with_session_start,
)
from closequarters.settings import HOT_KEY_SETTING, SLICE_SETTING, get_slice_seconds
from tests.comparison import (
    assert_same_rows,
    sorted_column_values,
    group_rows,
    to_records,
)
from tests.fleet import timestamp_at, make_dataframe
from tests.metrics import count_shuffled_rows

MAX_GAP = 60


@pytest.fixture(scope="module")
def rows():
    """Return rows sorted by key and time, with gaps below, at and above ``MAX_GAP``."""
    rng = random.Random(7)
    return [
        {
            "key": key,
            "event_time": timestamp_at(second - 2000),
            "state": rng.random() < 0.8,
        }
        for key, count in enumerate((1, 2, 40, 400))
        for second in accumulate(
            rng.choices(
                (1, 5, 20, MAX_GAP, MAX_GAP + 1, 900), (9, 9, 9, 3, 2, 1), k=count
            )
        )
    ]


@pytest.fixture
def shuffled(spark, rows):
    return make_dataframe(
        spark,
        random.Random(8).sample(rows, len(rows)),
        "key bigint, event_time timestamp, state boolean",
    )


@pytest.fixture(params=[1, 50, 3600])
def any_slice_length(request, configure):
    configure(SLICE_SETTING, request.param)
    configure(HOT_KEY_SETTING, 1)


def split_into_runs(rows, *group_cols):
    runs = []
    for previous, row in zip([None, *rows], rows):
        if previous and all(previous[name] == row[name] for name in group_cols):
            if (row["event_time"] - previous["event_time"]).total_seconds() <= MAX_GAP:
                runs[-1].append(row)
                continue
        runs.append([row])
    return runs


def described(run):
    return {
        "key": run[0]["key"],
        "start_time": run[0]["event_time"],
        "end_time": run[-1]["event_time"],
        "n": len(run),
    }


@pytest.mark.usefixtures("any_slice_length")
def test_adjacent_rows_match_lag_and_lead(rows, shuffled):
    expected = []
    for track in group_rows(rows, "key").values():
        times = [None, *({"event_time": row["event_time"]} for row in track), None]
        expected += [
            row | {"previous": times[idx], "following": times[idx + 2]}
            for idx, row in enumerate(track)
        ]
    assert_same_rows(
        with_adjacent_rows(shuffled, ["key"], ["event_time"], ["event_time"]), expected
    )


@pytest.mark.usefixtures("any_slice_length")
def test_row_numbers_follow_time_order_per_key(rows, shuffled):
    expected = [
        row | {"no": row_number}
        for track in group_rows(rows, "key").values()
        for row_number, row in enumerate(track, 1)
    ]
    assert_same_rows(with_row_number(shuffled, ["key"], ["event_time"], "no"), expected)


@pytest.mark.usefixtures("any_slice_length")
def test_aggregates_state_runs(rows, shuffled):
    expected = [
        described(run) | {"state": run[0]["state"]}
        for run in split_into_runs(rows, "key", "state")
    ]
    assert_same_rows(
        aggregate_state_runs(shuffled, ["key"], "state", {"n": (F.sum, 1)}, MAX_GAP),
        expected,
    )


def test_sessionizes_rows_and_assigns_session_start(rows, shuffled):
    runs = split_into_runs(rows, "key")
    assert_same_rows(
        sessionize(shuffled, ["key"], MAX_GAP, {"n": (F.sum, 1)}), map(described, runs)
    )
    session_rows = [
        row | {"start_time": run[0]["event_time"]} for run in runs for row in run
    ]
    assert_same_rows(with_session_start(shuffled, ["key"], MAX_GAP), session_rows)


def test_slice_duration_decreases_with_more_shuffle_partitions(spark, configure):
    assert get_slice_seconds(spark) == 3600
    configure("spark.sql.shuffle.partitions", 200_000)
    assert get_slice_seconds(spark) == 13
    configure(SLICE_SETTING, 120)
    assert get_slice_seconds(spark) == 120


def test_only_hot_keys_use_short_slices(spark, configure):
    configure(SLICE_SETTING, 60)
    configure(HOT_KEY_SETTING, 1000)
    # One hour of data: hot key 0 has one row per second, and 100 other keys each have one per minute.
    skewed_df = spark.range(3600 + 6000).selectExpr(
        "if(id < 3600, 0, id div 60) as key",
        "timestamp_seconds(if(id < 3600, id, id % 60 * 60)) as event_time",
    )
    adjacent_df = with_adjacent_rows(skewed_df, ["key"], ["event_time"], ["event_time"])
    assert len(adjacent_df.collect()) == 9600
    assert (
        count_shuffled_rows(adjacent_df._jdf.queryExecution())["key"]
        == 2 * 60 + 2 * 100
    )


def test_ranks_are_exact_with_ties_and_at_any_magnitude(spark):
    rng = random.Random(9)
    groups = {
        "one": [4.5],
        "tied": [0.0] * 30 + [1.0] * 30,
        "narrow": [1 + rng.random() * 1e-7 for _ in range(101)],
        "wide": [rng.choice((-1, 1)) * 10 ** rng.uniform(-12, 12) for _ in range(500)],
    }
    df = make_dataframe(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key string, x double",
    )
    actual_df = get_values_at_ranks(
        df, ["key"], "x", {"least": "1", "middle": "(n + 1) div 2", "most": "n"}
    )
    assert {row.key: row[1:] for row in actual_df.collect()} == {
        key: (min(values), sorted(values)[(len(values) - 1) // 2], max(values))
        for key, values in groups.items()
    }


def test_scan_receives_complete_sorted_groups_across_arrow_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    df = make_dataframe(
        spark,
        [(key, step) for step in (3, None, 1, 2) for key in ("a", None)],
        "key string, step bigint",
    )
    actual_df = scan_groups(
        df, ["key"], ["step"], lambda steps: [(str(list(steps)),)], "seen string"
    )
    assert_same_rows(
        actual_df,
        [{"key": key, "seen": "[(None,), (1,), (2,), (3,)]"} for key in ("a", None)],
    )


@pytest.mark.parametrize("links_per_task", [60, 10**6])
def test_connected_components_of_long_chain_star_and_isolated_nodes(
    spark, links_per_task
):
    chain = random.Random(10).sample(range(-400, 400), 400)
    star = list(range(1000, 1200))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star * 2),
        (2**62, 5000),
        (7000, 7000),
    ]
    expected = [sorted(chain), star, [5000, 2**62], [6000], [7000]]
    nodes_df = make_dataframe(
        spark, [(node,) for members in expected for node in members], "node_id bigint"
    )
    actual = to_records(
        with_connected_component(
            nodes_df,
            "node_id",
            make_dataframe(spark, edges, "one bigint, other bigint"),
            links_per_task,
        )
    )
    assert (
        sorted(
            sorted_column_values(members, "node_id")
            for members in group_rows(actual, "component").values()
        )
        == expected
    )
