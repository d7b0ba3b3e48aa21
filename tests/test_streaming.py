"""Streaming jobs write output incrementally and preserve state across micro-batches, restarts and failures."""

from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from closequarters.cli import main
from closequarters.operators import grid
from closequarters.sources.dataset import FEED_SCHEMA
from closequarters.streaming.detection import (
    LiveAlerts,
    LiveCleaning,
    LiveEpisodes,
    LiveTopEncounters,
)
from closequarters.streaming.feed import read_feed
from closequarters.streaming.landing import FeedLanding
from closequarters.streaming.monitoring import (
    AreaTraffic,
    LatestPositions,
    SilenceAlerts,
)
from tests.comparison import sorted_column_values, to_records
from tests.fleet import (
    ALDER,
    BIRCH,
    CEDAR,
    SECONDS_PER_DAY,
    make_message,
    place,
    make_report,
    seconds_since_midnight,
    make_arrow_table,
)
from tests.interruption import stopped_before_publishing
from tests.metrics import count_shuffled_rows


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure("spark.sql.shuffle.partitions", 2)


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes messages to a new Parquet file in the inbox and returns the inbox path."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def write_messages(*messages):
        pq.write_table(
            make_arrow_table(messages, FEED_SCHEMA), inbox / f"{uuid4().hex}.parquet"
        )
        return str(inbox)

    return write_messages


@pytest.fixture
def restarted(spark, tmp_path):
    """Return a factory that simulates a restart: each new job instance shares only the test's job directory."""
    return lambda job_cls: job_cls(spark, f"{tmp_path}/job")


def make_position_message(msg_id, mmsi, second, north_nm=0.0, delay=2, **fields):
    return make_message(
        msg_id, make_report(mmsi, second, place(north_nm), **fields), second + delay
    )


def make_heartbeat(second):
    return make_message(None, {}, second)


def test_landing_deduplicates_messages_regardless_of_redelivery_delay(
    deliver, restarted, tmp_path
):
    first_batch = [
        make_position_message(1, ALDER, -5, delay=600),
        make_position_message(2, ALDER, 0, delay=600.001),
        make_position_message(3, 12345, 0),
    ]
    restarted(FeedLanding).catch_up(deliver(*first_batch, *first_batch))
    # Simulate a failure between writing a batch and committing it to the checkpoint.
    for commit_file in (tmp_path / "job/checkpoint/commits").iterdir():
        commit_file.unlink()
    restarted(FeedLanding).catch_up(
        deliver(
            make_position_message(4, ALDER, 5 * SECONDS_PER_DAY, delay=-1),
            make_position_message(5, ALDER, -5),
            *first_batch,
        )
    )
    assert sorted(
        restarted(FeedLanding).result().select("msg_id", "outcome").collect()
    ) == [
        (1, "timely"),
        (2, "late"),
        (3, "invalid"),
        (4, "early"),
        (5, "timely"),
    ]
    assert [
        partition_dir.name
        for partition_dir in (tmp_path / "job/positions").glob("event_day=*")
    ] == ["event_day=2021-12-24"]


def test_jump_filter_uses_event_time_and_restores_state_after_restart(
    deliver, restarted
):
    restarted(LiveCleaning).catch_up(
        deliver(
            make_position_message(1, ALDER, 0),
            make_position_message(2, BIRCH, 610),
            make_heartbeat(620),
        )
    )
    assert sorted_column_values(restarted(LiveCleaning).result(), "msg_id") == [1]
    jump_from_stored_report = make_position_message(3, ALDER, 700, north_nm=40)
    out_of_order_predecessor = make_position_message(4, BIRCH, 600, delay=600)
    too_late = make_position_message(5, BIRCH, 590, delay=601)
    restarted(LiveCleaning).catch_up(
        deliver(
            jump_from_stored_report,
            too_late,
            out_of_order_predecessor,
            make_heartbeat(9000),
        )
    )
    assert sorted_column_values(restarted(LiveCleaning).result(), "msg_id") == [1, 4]


def test_pair_spanning_batches_alerts_exactly_once_despite_mid_batch_failure(
    deliver, restarted
):
    first_batch = [
        make_position_message(1, ALDER, 0),
        make_position_message(2, BIRCH, -30, north_nm=0.2),
        make_position_message(3, CEDAR, 60, north_nm=-0.01),
    ]
    restarted(LiveTopEncounters).catch_up(deliver(*first_batch, make_heartbeat(610)))
    assert sorted_column_values(restarted(LiveTopEncounters).result(), "msg_id_b") == [
        2
    ]
    inbox = deliver(*first_batch, make_heartbeat(9000))
    with stopped_before_publishing("top"):
        restarted(LiveTopEncounters).catch_up(inbox)
    restarted(LiveTopEncounters).catch_up(inbox)
    assert sorted(
        restarted(LiveAlerts).result().select("msg_id_a", "msg_id_b").collect()
    ) == [(1, 2), (1, 3)]
    top_encounters = restarted(LiveTopEncounters).result()
    assert sorted(top_encounters.select("encounter_rank", "msg_id_b").collect()) == [
        (1, 3),
        (2, 2),
    ]


def test_open_episode_survives_restart_and_is_written_on_close(deliver, restarted):
    def make_encounter_messages(second):
        return make_position_message(second, ALDER, second), make_position_message(
            second + 1, BIRCH, second, north_nm=0.1
        )

    def collect_spans(episodes):
        return [
            (
                seconds_since_midnight(row["start_time"]),
                seconds_since_midnight(row["end_time"]),
                row["alerts"],
            )
            for row in to_records(episodes)
        ]

    restarted(LiveEpisodes).catch_up(
        deliver(
            *make_encounter_messages(0),
            *make_encounter_messages(600),
            make_heartbeat(1100),
        )
    )
    assert collect_spans(restarted(LiveEpisodes).finished()) == []
    restarted(LiveEpisodes).catch_up(
        deliver(*make_encounter_messages(1201), make_heartbeat(2000))
    )
    assert collect_spans(restarted(LiveEpisodes).finished()) == [(0, 600, 2)]
    assert sorted(collect_spans(restarted(LiveEpisodes).result())) == [
        (0, 600, 2),
        (1201, 1201, 1),
    ]
    restarted(LiveEpisodes).catch_up(deliver(make_heartbeat(9000)))
    assert sorted(collect_spans(restarted(LiveEpisodes).finished())) == [
        (0, 600, 2),
        (1201, 1201, 1),
    ]


def test_older_report_does_not_overwrite_latest_position(deliver, restarted, tmp_path):
    first_batch = [
        make_position_message(5, ALDER, 100, sog=None),
        make_position_message(4, ALDER, 100),
        make_position_message(6, BIRCH, 0),
    ]
    assert (
        main(
            [
                "stream",
                "latest",
                "--inbox",
                deliver(*first_batch),
                "--folder",
                f"{tmp_path}/job",
            ]
        )
        == 0
    )
    late_messages = [
        make_position_message(9, ALDER, 50, delay=SECONDS_PER_DAY),
        make_position_message(1, BIRCH, 10, delay=SECONDS_PER_DAY),
    ]
    query = restarted(LatestPositions).follow(
        deliver(*late_messages, *first_batch), "100 milliseconds"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    latest_positions = (
        restarted(LatestPositions).result().select("mmsi", "msg_id", "sog")
    )
    assert sorted(latest_positions.collect()) == [(ALDER, 5, None), (BIRCH, 1, 10.0)]


def test_traffic_windows_are_written_as_they_close(deliver, restarted):
    def collect_windows():
        rows = to_records(restarted(AreaTraffic).result())
        return {
            seconds_since_midnight(row.pop("window_start")): tuple(row.values())
            for row in rows
        }

    first_batch = [
        make_position_message(1, ALDER, 0, sog=4),
        make_position_message(2, ALDER, 299, sog=6),
        make_position_message(3, BIRCH, 300, sog=0),
    ]
    restarted(AreaTraffic).catch_up(
        deliver(
            *first_batch,
            make_position_message(4, CEDAR, 0, north_nm=51),
            make_heartbeat(1000),
        )
    )
    assert collect_windows() == {-300: (2, 1, 1, 5.0)}
    restarted(AreaTraffic).catch_up(
        deliver(
            *first_batch,
            make_position_message(5, CEDAR, 500, delay=600, sog=0),
            make_heartbeat(9000),
        )
    )
    assert collect_windows() == {
        -300: (2, 1, 1, 5.0),
        0: (4, 3, 1, 5.0),
        300: (2, 2, 0, None),
    }


def test_silence_alert_fires_without_waiting_for_next_vessel_report(deliver, restarted):
    at_gap_threshold = [
        make_position_message(10 + i, BIRCH, 1800 * i) for i in range(3)
    ]
    restarted(SilenceAlerts).catch_up(
        deliver(
            make_position_message(1, ALDER, 0),
            make_position_message(2, CEDAR, 0, sog=0),
            *at_gap_threshold,
        )
    )
    assert sorted_column_values(restarted(SilenceAlerts).result(), "msg_id") == [1]
    over_gap_threshold = make_position_message(20, BIRCH, 3600 + 1801)
    restarted(SilenceAlerts).catch_up(
        deliver(
            make_position_message(1, ALDER, 0),
            over_gap_threshold,
            make_position_message(3, ALDER, 6100),
        )
    )
    assert sorted_column_values(restarted(SilenceAlerts).result(), "msg_id") == [1, 12]


def test_hot_mmsi_messages_are_aggregated_before_shuffle(deliver, restarted):
    for file_index in range(4):
        msg_ids = range(file_index, 3000, 4)
        inbox = deliver(
            *(
                make_position_message(
                    i, ALDER if i % 3 == 0 else BIRCH + i % 20, i // 3
                )
                for i in msg_ids
            )
        )
    job = restarted(SilenceAlerts)
    query = job.writer(read_feed(job.spark, inbox)).trigger(once=True).start()
    query.awaitTermination()
    assert count_shuffled_rows(query._jsq.streamingQuery().lastExecution())[
        "mmsi"
    ] in range(21, 4 + 20 + 1)


def test_skewed_batch_leaves_no_staging_files(spark, deliver, restarted, monkeypatch):
    monkeypatch.setattr(grid, "ROWS_PER_SHARD", 20)
    monkeypatch.setattr(grid, "CENSUS_SHARE", 0.5)
    staged_before = set(
        (checkpoint_dir := Path(spark.conf.get("spark.checkpoint.dir"))).glob(
            "*/stage-*"
        )
    )
    restarted(LiveAlerts).catch_up(
        deliver(
            *(make_position_message(i, ALDER + i, 0) for i in range(60)),
            make_heartbeat(9000),
        )
    )
    assert restarted(LiveAlerts).result().count() == 60 * 59 // 2
    assert set(checkpoint_dir.glob("*/stage-*")) == staged_before
