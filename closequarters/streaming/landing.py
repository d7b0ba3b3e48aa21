"""Exactly-once ingestion of the live feed: timely messages are parsed and all others are quarantined."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from closequarters.functions.clock import utc_day
from closequarters.operators.parsing import REPORT_COLUMNS, REPORT_SCHEMA, parse_reports
from closequarters.sources.dataset import ENVELOPE_SCHEMA, FEED_SCHEMA, RAW_COLUMNS
from closequarters.sources.sinks import read_or_empty, overwrite_partitions
from closequarters.sources.versioned import get_distinct_days
from closequarters.sources.workspace import staged
from closequarters.streaming.feed import TIMELY_OUTCOME, FeedJob, classify_message

_ENVELOPE_COLUMNS = ("msg_id", "received_at", "receiver")
_SCHEMAS = {
    "positions": f"{ENVELOPE_SCHEMA}, {REPORT_SCHEMA}, event_day date, batch_id bigint",
    "quarantine": f"{FEED_SCHEMA}, outcome string, received_day date, batch_id bigint",
}


class FeedLanding(FeedJob):
    """Maintains ``positions``, partitioned by event day, and ``quarantine``, partitioned by received day.

    A message can be redelivered at any time, so deduplicating in streaming state would need unbounded state.
    A duplicate always falls in the same day partition as the original, so each batch is instead
    anti-joined against the IDs already stored in the affected partitions.
    """

    def positions(self) -> DataFrame:
        """Return the parsed, timely messages."""
        return self._read("positions", _SCHEMAS["positions"])

    def quarantine(self) -> DataFrame:
        """Return the quarantined messages in raw form, with their outcomes."""
        return self._read("quarantine", _SCHEMAS["quarantine"])

    def result(self) -> DataFrame:
        """Return one row per message across both tables, with its outcome."""
        columns = [
            "msg_id",
            "received_at",
            "outcome",
            "event_time",
            "mmsi",
            "lat",
            "lon",
            "sog",
        ]
        timely_df = self.positions().withColumn("outcome", F.lit(TIMELY_OUTCOME))
        quarantined_df = parse_reports(
            self.quarantine(), keep=[*_ENVELOPE_COLUMNS, "outcome"]
        )
        return timely_df.select(columns).unionByName(quarantined_df.select(columns))

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        messages = feed.filter("msg_id is not null").withColumn(
            "raw", F.struct(*RAW_COLUMNS)
        )
        classified_df = parse_reports(
            messages, keep=[*_ENVELOPE_COLUMNS, "raw"]
        ).withColumn("outcome", classify_message(self.study))
        return classified_df.writeStream.foreachBatch(self._land)

    def _land(self, batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df.distinct(), self.spark) as messages:
            is_timely = F.col("outcome") == TIMELY_OUTCOME
            timely_df = messages.filter(is_timely).select(
                *_ENVELOPE_COLUMNS,
                *REPORT_COLUMNS,
                utc_day("event_time").alias("event_day"),
            )
            quarantined_df = messages.filter(~is_timely).select(
                *_ENVELOPE_COLUMNS,
                "raw.*",
                "outcome",
                utc_day("received_at").alias("received_day"),
            )
            self._append_unseen("positions", timely_df, "event_day", batch_id)
            self._append_unseen("quarantine", quarantined_df, "received_day", batch_id)

    def _append_unseen(
        self, table: str, df: DataFrame, day_col: str, batch_id: int
    ) -> None:
        path = f"{self.folder}/{table}"
        partitions = [f"{day_col}={day}" for day in get_distinct_days(df, day_col)]
        existing_df = read_or_empty(
            self.spark, path, _SCHEMAS[table], partitions
        ).filter(F.col("batch_id") < batch_id)
        new_df = df.join(
            existing_df.select("msg_id"), "msg_id", "left_anti"
        ).withColumn("batch_id", F.lit(batch_id))
        # Rebalance so that a day with a few late messages gets one file and a large day is split across several.
        overwrite_partitions(
            new_df.hint("rebalance", day_col), path, [day_col, "batch_id"]
        )
