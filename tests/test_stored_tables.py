"""Stored tables converge to the same state when updates are split, reordered, replayed or interrupted."""

from datetime import date
from types import SimpleNamespace

import pytest

from closequarters.functions.clock import utc_day
from closequarters.operators.filters import filter_valid_positions
from closequarters.plans import backfill
from closequarters.plans.backfill import PairResults
from closequarters.plans.directory import VesselDirectory
from closequarters.plans.position_store import PositionStore
from closequarters.queries.inputs import read_feed_messages, read_valid_archive
from closequarters.sources.versioned import DayPartitionedTable, SnapshotTable
from closequarters.sources.workspace import new_temp_path, stage
from tests.comparison import assert_same_rows, sorted_column_values, run_sql_definition
from tests.fleet import (
    ALDER,
    BIRCH,
    CEDAR,
    DAMSON,
    SECONDS_PER_DAY,
    make_dataframe,
    make_message,
    place,
    make_report,
    make_parsed_reports,
    make_parsed_messages,
)
from tests.interruption import stopped_before_publishing
from tests.metrics import track_staging_shuffles

EVE = date(2021, 12, 24)
CHRISTMAS = date(2021, 12, 25)


def test_stage_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in stage(spark.range(3)).inputFiles()
    )


def test_temp_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_temp_path(cluster_session, "stage")


def test_snapshot_changes_only_on_publish_and_retains_earlier_versions(spark, tmp_path):
    table = SnapshotTable(spark, f"{tmp_path}/ids", "id bigint")
    table.replace(spark.range(1), version=3)
    with stopped_before_publishing("ids"):
        table.replace(spark.range(9))
    table.replace(spark.range(9), version=3)
    table.replace(table.read().union(spark.range(5, 6)), version=10)
    assert [
        sorted_column_values(table.read(before), "id") for before in (3, 10, None)
    ] == [[], [0], [0, 5]]


def test_writer_expires_only_its_own_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SnapshotTable, "KEPT_VERSIONS", 1)
    SnapshotTable(spark, str(tmp_path), "id bigint").replace(spark.range(1))
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for num_rows in (2, 3, 4):
        table.replace(spark.range(num_rows))
    assert len(list(tmp_path.glob("write=*"))) == 2
    assert (table.read(before=1).count(), table.read().count()) == (1, 4)


def test_day_partitioned_table_overwrites_only_specified_partitions(spark, tmp_path):
    schema = "id bigint, event_day date"
    table = DayPartitionedTable(spark, str(tmp_path), schema)
    table.replace(
        make_dataframe(
            spark, [(1, date(2021, 12, 1)), (2, EVE), (3, CHRISTMAS)], schema
        )
    )
    table.replace(make_dataframe(spark, [(4, EVE)], schema), {EVE, CHRISTMAS})
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace(make_dataframe(spark, [(5, CHRISTMAS)], schema), {EVE})
    assert sorted_column_values(table.read(), "id") == [1, 4]


def test_merge_feed_handles_out_of_order_batches_and_retry_after_failure(
    spark, awkward_dir, tmp_path
):
    store = PositionStore(spark, f"{tmp_path}/store")
    messages = filter_valid_positions(read_feed_messages(spark, awkward_dir))
    store.load_archive(read_valid_archive(spark, awkward_dir))
    store.merge_feed(messages.filter("msg_id > 9000"))
    with stopped_before_publishing("store"):
        store.merge_feed(messages.filter("msg_id < 12000"))
    store.merge_feed(messages.filter("msg_id < 12000"))
    assert_same_rows(
        store.read().drop("event_day"),
        run_sql_definition("merge_feed_into_archive", awkward_dir),
    )


def test_directory_upsert_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    directory = VesselDirectory(spark, str(tmp_path))
    messages = filter_valid_positions(read_feed_messages(spark, awkward_dir))
    for reports in (
        messages,
        read_valid_archive(spark, awkward_dir),
        messages.filter(utc_day("event_time") <= EVE),
    ):
        directory.upsert(reports)
    assert_same_rows(
        directory.read(), run_sql_definition("vessel_directory_upsert", awkward_dir)
    )


def test_backfill_adds_withdraws_and_revises_pairs_on_retry_after_failure(
    spark, tmp_path
):
    encounters = [
        (BIRCH, -3 * SECONDS_PER_DAY),
        (CEDAR, 10),
        (DAMSON, 2 * SECONDS_PER_DAY),
    ]
    archived_reports = [make_report(ALDER, second) for _, second in encounters] + [
        make_report(ALDER, 4 * SECONDS_PER_DAY + 10)
    ]
    archived_reports += [
        make_report(other_mmsi, second, place(0.1)) for other_mmsi, second in encounters
    ]
    late_messages = [
        make_message(1, make_report(BIRCH, -3 * SECONDS_PER_DAY, place(0.1)), 0),
        # Precedes an archived report from the next day by 20 seconds, so the jump filter drops that report.
        make_message(2, make_report(CEDAR, -10, place(5)), 0),
        *[
            make_message(
                3, make_report(DAMSON, 2 * SECONDS_PER_DAY + 40, place(0.05)), 0
            )
        ]
        * 2,
        make_message(4, make_report(BIRCH, 4 * SECONDS_PER_DAY - 30), 0),
    ]
    results = PairResults(spark, str(tmp_path))
    results.build(make_parsed_reports(spark, archived_reports))
    with stopped_before_publishing("results"):
        results.backfill(make_parsed_messages(spark, late_messages))

    changes = results.backfill(make_parsed_messages(spark, late_messages)).collect()
    assert {(row.event_day.day, row.mmsi_b, row.change_kind) for row in changes} == {
        (25, CEDAR, "withdrawn"),
        (27, DAMSON, "revised"),
        (28, BIRCH, "added"),
    }
    assert results.backfill(make_parsed_messages(spark, late_messages)).isEmpty()
    assert {
        (row.event_day.day, row.mmsi_b, row.candidates)
        for row in results.read().collect()
    } == {
        (22, BIRCH, 1),
        (27, DAMSON, 2),
        (28, BIRCH, 1),
    }


@pytest.mark.parametrize("groups", [1, 1000])
def test_backfill_does_not_shuffle_hot_mmsi_into_one_task(
    spark, tmp_path, configure, monkeypatch, groups
):
    # Disable automatic broadcast joins to simulate a large archive, where no table is small enough to broadcast.
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(backfill, "VESSEL_GROUPS", groups, raising=False)
    hot_key_reports = [make_report(ALDER, 40 * i) for i in range(900)]
    results = PairResults(spark, str(tmp_path))
    results.build(
        make_parsed_reports(
            spark,
            [
                *hot_key_reports,
                make_report(BIRCH, -50, place(0.1)),
                make_report(CEDAR, 4000, place(0.1)),
            ],
        )
    )

    shuffle_counts = track_staging_shuffles(monkeypatch)
    changes = results.backfill(
        make_parsed_messages(spark, [make_message(1, make_report(ALDER, -40), 0)])
    )
    assert changes.select("mmsi_b", "old_candidates", "new_candidates").collect() == [
        (BIRCH, 1, 2)
    ]
    assert sorted(results.read().select("mmsi_b", "candidates").collect()) == [
        (BIRCH, 2),
        (CEDAR, 3),
    ]
    assert (
        sum(
            num_rows
            for keys, num_rows in shuffle_counts.items()
            if "time" not in keys and "cell" not in keys
        )
        < len(hot_key_reports) / 10
    )
