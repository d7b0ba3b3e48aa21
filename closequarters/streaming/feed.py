"""The live feed source: a directory of Parquet message files that arrive in ``received_at`` order.

A row with a null ``msg_id`` is a *heartbeat*. It carries no report and only advances the feed's clock
to its ``received_at``, which lets jobs flush buffered state while the feed is idle.
"""

import math
from abc import ABC, abstractmethod
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from closequarters.functions.clock import add_seconds
from closequarters.functions.columns import first_failed_check
from closequarters.operators.filters import is_valid
from closequarters.operators.parsing import parse_reports
from closequarters.sources.dataset import FEED_SCHEMA
from closequarters.sources.files import SharedPath
from closequarters.sources.sinks import read_or_empty
from closequarters.study import DEFAULT_STUDY, MAX_DELAY_SECONDS, Study

TIMELY_OUTCOME = "timely"
# One second more than the maximum delay, because Spark drops rows that fall exactly on the watermark.
WATERMARK_SECONDS = MAX_DELAY_SECONDS + 1
MESSAGES_PER_DELIVERY = 5_000_000


def read_feed(spark: SparkSession, input_dir: str, **options: str) -> DataFrame:
    """Read a directory recursively as a stream with the feed schema. Options are passed to Spark's file source."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .options(recursiveFileLookup=True, **options)
        .parquet(input_dir)
    )


def classify_message(study: Study) -> Column:
    """Classify a parsed message as 'invalid', 'early', 'late' or 'timely'. Requires the ``received_at`` column."""
    received_at = F.col("received_at")
    checks = {
        "invalid": is_valid(study),
        "early": received_at >= F.col("event_time"),
        "late": received_at <= add_seconds("event_time", MAX_DELAY_SECONDS),
    }
    return first_failed_check(checks, TIMELY_OUTCOME)


def filter_timely_messages(
    feed: DataFrame, study: Study, predicate: Column | None = None
) -> DataFrame:
    """Return heartbeats and parsed, timely messages matching ``predicate``, with a watermark on ``event_time``.

    Lateness is based on each message's event and arrival times rather than the watermark, so results
    are independent of batch boundaries and the watermark never drops a message.

    Each heartbeat produces two rows: one advances the watermark and the other is timestamped at the
    new watermark, so jobs can track event-time progress even when no message is emitted.
    """
    is_heartbeat = F.isnull("msg_id")
    is_selected = (classify_message(study) == TIMELY_OUTCOME) & (
        F.lit(True) if predicate is None else predicate
    )
    heartbeat_times = F.array(
        "received_at", add_seconds("received_at", -WATERMARK_SECONDS)
    )
    return (
        parse_reports(feed, keep=["msg_id", "received_at"])
        .filter(is_heartbeat | is_selected)
        .withColumn(
            "event_time",
            F.explode(
                F.when(is_heartbeat, heartbeat_times).otherwise(F.array("event_time"))
            ),
        )
        .withWatermark("event_time", f"{WATERMARK_SECONDS} seconds")
    )


class FeedJob(ABC):
    """A resumable streaming job that stores its checkpoint and tables in one directory."""

    def __init__(
        self, spark: SparkSession, folder: str, study: Study = DEFAULT_STUDY
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.study = study

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        """Build the checkpointed stream writer. The caller sets the trigger and starts it."""
        return self._writer(feed).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )

    def follow(self, input_dir: str, interval: str = "1 minute") -> StreamingQuery:
        """Start a query that processes new files, one micro-batch per interval, until it is stopped."""
        return (
            self.writer(read_feed(self.spark, input_dir))
            .trigger(processingTime=interval)
            .start()
        )

    def catch_up(self, input_dir: str) -> None:
        """Process all available input, then stop."""
        self.writer(read_feed(self.spark, input_dir)).trigger(
            availableNow=True
        ).start().awaitTermination()

    def replay(self, recording: DataFrame, min_deliveries: int = 2) -> DataFrame:
        """Replay an entire recorded feed through the job and return the result.

        The recording is partitioned into deliveries in a single pass, and the job is restarted for each.
        """
        input_dir = f"{self.folder}/replay"
        staging_dir = f"{self.folder}/waiting-{uuid4().hex}"
        final_heartbeat = (
            self._end_of(recording)
            .toDF("received_at")
            .filter("received_at is not null")
        )
        messages = recording.unionByName(final_heartbeat, allowMissingColumns=True)
        messages.withColumn(
            "delivery", assign_delivery_number(recording, min_deliveries)
        ).write.parquet(staging_dir, partitionBy="delivery")
        partitions = (
            name
            for name in SharedPath(self.spark, staging_dir).names()
            if name.startswith("delivery=")
        )
        for delivery_no in sorted(
            int(name.removeprefix("delivery=")) for name in partitions
        ):
            SharedPath(self.spark, f"{staging_dir}/delivery={delivery_no}").move_to(
                f"{input_dir}/{delivery_no}"
            )
            self.catch_up(input_dir)
        SharedPath(self.spark, staging_dir).remove()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    @abstractmethod
    def _writer(self, feed: DataFrame) -> DataStreamWriter: ...

    def _end_of(self, recording: DataFrame) -> DataFrame:
        """Return the timestamp of a replay's final heartbeat, by default late enough to close every window."""
        return recording.select(add_seconds(F.max("received_at"), 3600))

    def _file_sink(self, df: DataFrame, table: str) -> DataStreamWriter:
        return (
            df.writeStream.outputMode("append")
            .format("parquet")
            .option("path", f"{self.folder}/{table}")
        )

    def _read(self, table: str, schema: str) -> DataFrame:
        return read_or_empty(self.spark, f"{self.folder}/{table}", schema)


def assign_delivery_number(recording: DataFrame, min_deliveries: int) -> Column:
    """Return a delivery number that buckets a recorded feed into ascending, equal-width ``received_at`` ranges."""
    received_seconds = F.unix_seconds("received_at")
    row_count, bounds = recording.select(
        F.count("*"), F.percentile_approx(received_seconds, [0.01, 0.99], 1000)
    ).first()
    start, end = bounds or (0, 0)
    num_deliveries = max(min_deliveries, math.ceil(row_count / MESSAGES_PER_DELIVERY))
    bucket = F.floor((received_seconds - start) / (end - start + 1) * num_deliveries)
    return F.least(F.greatest(bucket, F.lit(0)), F.lit(num_deliveries - 1))
