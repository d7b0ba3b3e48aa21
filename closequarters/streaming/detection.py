"""Streaming encounter detection: clean points, alerts, top encounters and episodes.

Messages can be out of order or duplicated. A streaming aggregation keyed by message buffers each
one until the watermark passes it and then emits it once. Micro-batches therefore cover complete,
consecutive event-time ranges, so the batch operators can be reused, including their skew handling
for high-volume vessels and dense cells.

The state carried between batches is small: each vessel's latest fix, the last minute of points and
the open episodes. It is versioned by batch ID and read from the previous batch, so a batch retried
after a restart starts from the same state and writes the same rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from closequarters.functions.clock import seconds_between
from closequarters.functions.geo import distance_key
from closequarters.operators.candidates import find_candidates, with_contact_columns
from closequarters.operators.cleaning import (
    FIX_COLUMNS,
    FIX_SCHEMA,
    STEP_COLUMNS,
    TRACK_ORDER,
    get_latest_fixes,
    passes_gate,
    compute_track_steps,
)
from closequarters.operators.filters import is_moving_in_area
from closequarters.operators.pairs import PAIR_KEYS
from closequarters.operators.sequences import sessionize
from closequarters.sources.sinks import get_column_names
from closequarters.sources.versioned import SnapshotTable
from closequarters.sources.workspace import staged, staging_scope
from closequarters.streaming.feed import FeedJob, filter_timely_messages
from closequarters.study import DEFAULT_STUDY, EPISODE_GAP_SECONDS, Study

POINT_SCHEMA = (
    f"msg_id bigint, {FIX_SCHEMA}, sog double, cog double, name string, "
    + ", ".join(f"{name} double" for name in STEP_COLUMNS)
)
_MESSAGE_PAIR_SCHEMA = "msg_id_a bigint, msg_id_b bigint, mmsi_a bigint, mmsi_b bigint, collision_time timestamp"
ALERT_SCHEMA = (
    f"{_MESSAGE_PAIR_SCHEMA}, collision_lat double, collision_lon double, time_delta_seconds bigint, "
    "distance_nm double, likely_physical_collision boolean"
)
TOP_SCHEMA = f"encounter_rank int, {_MESSAGE_PAIR_SCHEMA}, time_delta_seconds bigint, distance_nm double"
EPISODE_SCHEMA = (
    "mmsi_a bigint, mmsi_b bigint, start_time timestamp, end_time timestamp, alerts bigint, "
    "min_distance_nm double"
)


class LiveCleaning(FeedJob):
    """Cleans timely messages and appends the resulting points to the ``clean_points`` table."""

    def __init__(
        self, spark: SparkSession, folder: str, study: Study = DEFAULT_STUDY
    ) -> None:
        super().__init__(spark, folder, study)
        self._last_fixes = SnapshotTable(spark, f"{folder}/last_fixes", FIX_SCHEMA)

    def result(self) -> DataFrame:
        return self._read("clean_points", POINT_SCHEMA)

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        moving_messages = filter_timely_messages(
            feed, self.study, is_moving_in_area(self.study)
        )
        deduplicated = (
            moving_messages.groupBy("msg_id", "mmsi", *TRACK_ORDER)
            .count()
            .drop("count")
        )
        return deduplicated.writeStream.outputMode("append").foreachBatch(
            self._on_messages
        )

    def _on_messages(self, batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df, self.spark) as staged_df:
            max_event_seconds = staged_df.select(
                F.max(F.unix_seconds("event_time"))
            ).first()[0]
            if max_event_seconds is None:
                return
            # Drop heartbeats here: in the streaming plan, the filter would be pushed below the watermark.
            messages = staged_df.filter("msg_id is not null").withColumn(
                "copies", F.lit(1)
            )
            prev_fixes = self._last_fixes.read(before=batch_id)
            clean_df = compute_track_steps(
                messages, prev_fixes, tie_break=["msg_id"]
            ).filter(passes_gate(self.study))
            points = self._append_batch(
                "clean_points", clean_df, POINT_SCHEMA, batch_id
            )
            self._last_fixes.replace(get_latest_fixes(messages, prev_fixes), batch_id)
        with staging_scope():
            self._on_points(
                points, batch_id, F.timestamp_seconds(F.lit(max_event_seconds))
            )

    def _on_points(self, points: DataFrame, batch_id: int, watermark: Column) -> None:
        """Hook called with each batch's clean points. Points in later batches have event times after ``watermark``."""

    def _append_batch(
        self, table: str, df: DataFrame, schema: str, batch_id: int
    ) -> DataFrame:
        """Overwrite the table's partition for this batch and read it back to avoid recomputation."""
        partition = f"{table}/batch_id={batch_id}"
        df.select(get_column_names(schema)).write.parquet(
            f"{self.folder}/{partition}", mode="overwrite"
        )
        return self._read(partition, schema)


class LiveAlerts(LiveCleaning):
    """Extends ``LiveCleaning`` to append every close pair of clean points to the ``alerts`` table."""

    def __init__(
        self, spark: SparkSession, folder: str, study: Study = DEFAULT_STUDY
    ) -> None:
        super().__init__(spark, folder, study)
        self._recent_points = SnapshotTable(
            spark, f"{folder}/recent_points", f"msg_id bigint, {FIX_SCHEMA}"
        )

    def result(self) -> DataFrame:
        return self._read("alerts", ALERT_SCHEMA)

    def _on_points(self, points: DataFrame, batch_id: int, watermark: Column) -> None:
        prev_points = self._recent_points.read(before=batch_id).withColumn(
            "is_new", F.lit(False)
        )
        active_points = points.selectExpr(
            "msg_id", "mmsi", *FIX_COLUMNS, "true as is_new"
        ).unionByName(prev_points)
        pairs = find_candidates(
            active_points.withColumn("copies", F.lit(1)), self.study
        ).filter("is_new_a or is_new_b")
        alerts = self._append_batch(
            "alerts", with_contact_columns(pairs, self.study), ALERT_SCHEMA, batch_id
        )
        is_within_lookback = (
            seconds_between("event_time", watermark) < self.study.max_time_delta_seconds
        )
        self._recent_points.replace(active_points.filter(is_within_lookback), batch_id)
        self._on_alerts(alerts, batch_id, watermark)

    def _on_alerts(self, alerts: DataFrame, batch_id: int, watermark: Column) -> None:
        """Hook called with each batch's alerts."""


class LiveTopEncounters(LiveAlerts):
    """Extends ``LiveAlerts`` to rank the ``study.top_candidates`` closest alerts in the ``top`` table."""

    def __init__(
        self, spark: SparkSession, folder: str, study: Study = DEFAULT_STUDY
    ) -> None:
        super().__init__(spark, folder, study)
        self._top = SnapshotTable(spark, f"{folder}/top", TOP_SCHEMA)

    def result(self) -> DataFrame:
        return self._top.read()

    def _on_alerts(self, alerts: DataFrame, batch_id: int, watermark: Column) -> None:
        prev_top = self._top.read(before=batch_id).drop("encounter_rank")
        order = [
            distance_key("distance_nm"),
            "time_delta_seconds",
            *PAIR_KEYS,
            "msg_id_a",
            "msg_id_b",
        ]
        closest = (
            prev_top.unionByName(alerts.select(prev_top.columns))
            .orderBy(order)
            .limit(self.study.top_candidates)
        )
        self._top.replace(
            closest.withColumn(
                "encounter_rank", F.row_number().over(Window.orderBy(order))
            ),
            batch_id,
        )


class LiveEpisodes(LiveAlerts):
    """Extends ``LiveAlerts`` to sessionize alerts by vessel pair and append closed sessions to ``episodes``."""

    def __init__(
        self, spark: SparkSession, folder: str, study: Study = DEFAULT_STUDY
    ) -> None:
        super().__init__(spark, folder, study)
        self._open = SnapshotTable(spark, f"{folder}/open_episodes", EPISODE_SCHEMA)

    def finished(self) -> DataFrame:
        return self._read("episodes", EPISODE_SCHEMA)

    def result(self) -> DataFrame:
        """Return both closed and open episodes."""
        return self.finished().unionByName(self._open.read())

    def _on_alerts(self, alerts: DataFrame, batch_id: int, watermark: Column) -> None:
        alert_intervals = alerts.selectExpr(
            *PAIR_KEYS,
            "collision_time as start_time",
            "collision_time as end_time",
            "1 as alerts",
            "distance_nm as min_distance_nm",
        )
        intervals = self._open.read(before=batch_id).unionByName(alert_intervals)
        measures = {
            "alerts": (F.sum, "alerts"),
            "min_distance_nm": (F.min, "min_distance_nm"),
        }
        sessions = sessionize(
            intervals,
            PAIR_KEYS,
            EPISODE_GAP_SECONDS,
            measures,
            start="start_time",
            end="end_time",
        )
        # A future point can still pair with a recent one, producing an alert timestamped before the watermark.
        timeout_seconds = EPISODE_GAP_SECONDS + self.study.max_time_delta_seconds
        is_closed = seconds_between("end_time", watermark) > timeout_seconds
        with staged(sessions) as episodes:
            self._append_batch(
                "episodes", episodes.filter(is_closed), EPISODE_SCHEMA, batch_id
            )
            self._open.replace(episodes.filter(~is_closed), batch_id)
