"""Temporal range joins that match events to nearby track points or to the intervals containing them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closequarters.functions.clock import add_seconds, time_bucket

SPAN_BUCKET_SECONDS = 3600


def join_points_in_window(
    events: DataFrame,
    points: DataFrame,
    time_col: str,
    seconds: int,
    how: str = "inner",
    after: bool = True,
) -> DataFrame:
    """Join each event to its vessel's points up to ``seconds`` before ``time_col`` and, if ``after``, after it.

    The join keys are ``mmsi`` and a time bucket, so each event is compared with nearby points rather than
    the whole track, and high-volume vessels are spread across tasks. A left join returns a row with null
    point columns for each empty bucket, so aggregate its result.
    """
    start = add_seconds(time_col, -seconds)
    end = add_seconds(time_col, seconds if after else 0)
    bucketed = points.withColumnRenamed("mmsi", "point_mmsi").withColumn(
        "point_bucket", _bucket("event_time", seconds)
    )
    join_condition = F.expr("mmsi = point_mmsi and bucket = point_bucket") & F.col(
        "event_time"
    ).between(start, end)
    joined = _explode_time_buckets(events, start, end, seconds).join(
        bucketed, join_condition, how
    )
    return joined.drop("bucket", "point_bucket", "point_mmsi")


def prefilter_points_by_bucket(
    points: DataFrame, events: DataFrame, time_col: str, seconds: int
) -> DataFrame:
    """Keep points that share a vessel and time bucket with an event's window, without duplicating them.

    The result covers every point ``join_points_in_window`` would match, so the rest can skip preprocessing.
    """
    event_buckets = _explode_time_buckets(
        events, add_seconds(time_col, -seconds), add_seconds(time_col, seconds), seconds
    )
    bucketed = points.withColumn("bucket", _bucket("event_time", seconds))
    return bucketed.join(
        event_buckets.select("mmsi", "bucket"), ["mmsi", "bucket"], "left_semi"
    ).drop("bucket")


def join_containing_intervals(
    events: DataFrame,
    time_col: str,
    intervals: DataFrame,
    start: Column,
    end: Column,
    join_keys: Sequence[str],
) -> DataFrame:
    """Join events to the intervals containing ``time_col`` (inclusive), on ``join_keys`` and hourly buckets."""
    bucketed = events.withColumn("bucket", _bucket(time_col, SPAN_BUCKET_SECONDS))
    joined = bucketed.join(
        _explode_time_buckets(intervals, start, end, SPAN_BUCKET_SECONDS),
        [*join_keys, "bucket"],
    )
    return joined.filter(F.col(time_col).between(start, end)).drop("bucket")


def _explode_time_buckets(
    df: DataFrame, start: Column, end: Column, seconds: int
) -> DataFrame:
    return df.withColumn(
        "bucket", F.explode(F.sequence(_bucket(start, seconds), _bucket(end, seconds)))
    )


def _bucket(time_col: Column | str, seconds: int) -> Column:
    return time_bucket(time_col, max(seconds, 60))
