"""Streaming fleet monitoring: latest positions, area traffic and alerts for vessels that stop reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from closequarters.functions.clock import add_seconds
from closequarters.operators.filters import (
    in_area,
    is_moving_in_area,
    is_under_way,
    filter_valid_positions,
)
from closequarters.operators.parsing import parse_reports
from closequarters.sources.sinks import get_column_names
from closequarters.sources.versioned import SnapshotTable
from closequarters.streaming.feed import (
    WATERMARK_SECONDS,
    FeedJob,
    filter_timely_messages,
)
from closequarters.study import DEFAULT_STUDY, SILENCE_SECONDS, Study


class LatestPositions(FeedJob):
    """Upserts each vessel's latest valid message into the ``latest`` table, including late arrivals."""

    SCHEMA = (
        "mmsi bigint, msg_id bigint, event_time timestamp, lat double, lon double, sog double, "
        "cog double, nav_status string, name string"
    )

    def __init__(
        self, spark: SparkSession, folder: str, study: Study = DEFAULT_STUDY
    ) -> None:
        super().__init__(spark, folder, study)
        self._latest = SnapshotTable(spark, f"{folder}/latest", self.SCHEMA)

    def result(self) -> DataFrame:
        return self._latest.read()

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        valid_df = filter_valid_positions(
            parse_reports(feed, keep=["msg_id"]), self.study
        )
        return valid_df.select(get_column_names(self.SCHEMA)).writeStream.foreachBatch(
            self._upsert
        )

    def _upsert(self, messages: DataFrame, batch_id: int) -> None:
        message_struct = F.struct(
            "event_time", "msg_id", "lat", "lon", "sog", "cog", "nav_status", "name"
        )
        combined_df = self._latest.read(before=batch_id).unionByName(messages)
        latest_df = combined_df.groupBy("mmsi").agg(
            F.max(message_struct).alias("newest")
        )
        self._latest.replace(latest_df.select("mmsi", "newest.*"), batch_id)


class AreaTraffic(FeedJob):
    """Appends area traffic metrics to the ``windows`` table, over 10-minute windows sliding every 5 minutes.

    Streaming does not support distinct counts, so the job aggregates by window and vessel, then counts
    those rows per window. The count is exact and avoids collecting a window's vessels in one place.
    """

    SCHEMA = "window_start timestamp, messages bigint, vessels bigint, moving_vessels bigint, mean_moving_sog double"

    def result(self) -> DataFrame:
        return self._read("windows", self.SCHEMA)

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        moving_sog = F.when(is_under_way(self.study), F.col("sog"))
        per_vessel = (
            filter_timely_messages(feed, self.study, in_area(self.study))
            .select("msg_id", "mmsi", "event_time", moving_sog.alias("moving_sog"))
            .dropDuplicates(["msg_id", "event_time"])
            .groupBy(F.window("event_time", "10 minutes", "5 minutes"), "mmsi")
            .agg(
                F.count("msg_id").alias("messages"),
                F.count("moving_sog").alias("moving_messages"),
                F.sum("moving_sog").alias("sog_total"),
            )
        )
        per_window = per_vessel.groupBy("window").agg(
            F.expr("sum(messages) as messages"),
            F.expr("count(mmsi) as vessels"),
            F.expr("count_if(moving_messages > 0) as moving_vessels"),
            F.expr(
                "try_divide(sum(sog_total), sum(moving_messages)) as mean_moving_sog"
            ),
        )
        windows = per_window.filter("messages > 0").withColumn(
            "window_start", F.col("window.start")
        )
        return self._file_sink(windows.select(get_column_names(self.SCHEMA)), "windows")


class SilenceAlerts(FeedJob):
    """Appends an alert to the ``silences`` table when a vessel under way in the area stops reporting.

    Each period of continuous reporting is a session window. It closes once the rest of the feed advances
    the watermark past the session gap, without waiting for another message from the vessel.

    The job enables Spark's local session merging before the shuffle to limit skew. Messages for a hot key
    stay in the tasks that read them, and each task shuffles only one row per session.
    """

    SCHEMA = "msg_id bigint, mmsi bigint, last_heard timestamp, lat double, lon double, sog double"

    def result(self) -> DataFrame:
        return self._read("silences", self.SCHEMA)

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        self.spark.conf.set(
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", True
        )
        # Timestamps are whole seconds, so the extra half second keeps a gap exactly at the limit in one session.
        session = F.session_window("event_time", f"{SILENCE_SECONDS}.5 seconds")
        message = F.struct(
            F.col("event_time").alias("last_heard"),
            "msg_id",
            "lat",
            "lon",
            "sog",
            is_moving_in_area(self.study).alias("moving"),
        )
        sessions = (
            filter_timely_messages(feed, self.study)
            .groupBy("mmsi", session)
            .agg(F.max(message).alias("last"))
        )
        alerts = sessions.filter("last.moving").select("mmsi", "last.*")
        return self._file_sink(alerts.select(get_column_names(self.SCHEMA)), "silences")

    def _end_of(self, recording: DataFrame) -> DataFrame:
        """Advance the watermark only to the last message, so the end of a recording does not trigger alerts."""
        return filter_timely_messages(recording, self.study).select(
            add_seconds(F.max("event_time"), WATERMARK_SECONDS)
        )
