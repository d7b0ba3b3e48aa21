"""Skew-resistant window operations that never sort all of a key's rows in one task.

One vessel ID can account for a third of all reports, so a window partitioned by ID alone would create
a straggler task. These operators instead sort within *time slices* of a key, then merge the slices using
only their boundary rows. The slice length affects partitioning, never the results.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closequarters.functions.clock import seconds_between, time_bucket
from closequarters.functions.columns import as_column
from closequarters.settings import (
    MAX_SLICE_SECONDS,
    get_hot_key_threshold,
    get_slice_seconds,
)

# Any key outside this many most frequent keys has too small a share of the rows to delay a stage.
MAX_HOT_KEYS = 100_000

# Output column -> (aggregate function, input). The function is also applied to its own partial
# results, so it must support re-aggregation, as sum, min and max do.
Measures = Mapping[str, tuple[Callable[[str], Column], Column | str | int]]


def with_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    one_per_instant: bool = False,
) -> DataFrame:
    """Add ``previous`` and ``following`` structs with the lag and lead of ``value_cols`` for each key.

    ``order_cols`` must start with a timestamp and be unique within a key. With ``one_per_instant``,
    uniqueness is not required: rows are deduplicated to the first per timestamp in the same shuffle.
    """
    time_col = order_cols[0]
    value_struct = F.struct(*value_cols)
    slice_window = Window.partitionBy(*keys, "time_slice").orderBy(*order_cols)
    df = _with_time_slice(df, keys, time_col)
    if one_per_instant:
        df = df.withColumn(
            "same_time", F.lag(time_col).over(slice_window).eqNullSafe(F.col(time_col))
        )
        df = df.filter("not same_time").drop("same_time")
    adjacent_df = df.withColumns(
        {
            "previous": F.lag(value_struct).over(slice_window),
            "following": F.lead(value_struct).over(slice_window),
            "at_edge": F.lag(time_col).over(slice_window).isNull()
            | F.lead(time_col).over(slice_window).isNull(),
        }
    )
    key_window = Window.partitionBy(*keys).orderBy(*order_cols)
    boundary_df = adjacent_df.filter("at_edge").withColumns(
        {
            "previous": F.coalesce("previous", F.lag(value_struct).over(key_window)),
            "following": F.coalesce("following", F.lead(value_struct).over(key_window)),
        }
    )
    return (
        adjacent_df.filter("not at_edge")
        .unionByName(boundary_df)
        .drop("at_edge", "time_slice")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key as ``output_col``. ``order_cols`` must start with a timestamp."""
    df = _with_time_slice(df, keys, order_cols[0])
    slice_keys = [*keys, "time_slice"]
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("time_slice")
    )
    offsets_df = (
        df.groupBy(slice_keys)
        .count()
        .withColumn("count", cumulative_count - F.col("count"))
    )
    slice_row_number = F.row_number().over(
        Window.partitionBy(slice_keys).orderBy(*order_cols)
    )
    return (
        df.join(offsets_df, slice_keys)
        .withColumn(output_col, F.col("count") + slice_row_number)
        .drop("time_slice", "count")
    )


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    max_gap_seconds: int,
    measures: Measures,
    start: str = "event_time",
    end: str | None = None,
) -> DataFrame:
    """Aggregate each key's rows into sessions, splitting at gaps longer than ``max_gap_seconds``.

    Rows are point events, or intervals if ``end`` is given. Returns the keys, ``start_time``, ``end_time``
    and the measures. Rows that start in the same gap-sized bucket always share a session, so they are
    pre-aggregated before the shuffle and each key's window processes one row per bucket.
    """
    buckets_df = _preaggregate_by_gap_bucket(
        _to_intervals(df, keys, measures, start, end or start),
        keys,
        max_gap_seconds,
        measures,
    )
    return _merge_adjacent_intervals(
        buckets_df, keys, _within_gap(keys, max_gap_seconds), measures
    )


def with_session_start(
    df: DataFrame, keys: Sequence[str], max_gap_seconds: int
) -> DataFrame:
    """Add the ``start_time`` of each row's session, as defined by ``sessionize``."""
    intervals_df = _to_intervals(df, keys, {}, "event_time", "event_time")
    new_session_start = F.when(_within_gap(keys, max_gap_seconds), None).otherwise(
        F.col("start_time")
    )
    latest_start = F.max("own_start").over(
        Window.partitionBy(*keys).orderBy("start_time")
    )
    session_starts_df = (
        _preaggregate_by_gap_bucket(intervals_df, keys, max_gap_seconds, {})
        .withColumn("own_start", new_session_start)
        .select(*keys, "bucket", latest_start.alias("start_time"))
    )
    df = df.withColumn("bucket", time_bucket("event_time", max_gap_seconds))
    return df.join(session_starts_df, [*keys, "bucket"]).drop("bucket")


def aggregate_state_runs(
    df: DataFrame,
    keys: Sequence[str],
    state_col: str,
    measures: Measures,
    max_gap_seconds: int | None = None,
) -> DataFrame:
    """Aggregate each key's consecutive rows with the same ``state_col`` into one row per run.

    A gap longer than ``max_gap_seconds``, if given, also ends a run. Each key must have at most one row
    per ``event_time``. Returns the keys, ``start_time``, ``end_time``, the measures and the state.
    """

    def continues_run(partition_cols: Sequence[str]) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy("start_time")
        same_state = F.lag(state_col).over(window) == F.col(state_col)
        if max_gap_seconds is None:
            return same_state
        gap = seconds_between(F.lag("end_time").over(window), "start_time")
        return same_state & (gap <= max_gap_seconds)

    measures = {**measures, state_col: (F.min, state_col)}
    slice_keys = [*keys, "time_slice"]
    slice_window = Window.partitionBy(slice_keys).orderBy("start_time")
    intervals_df = _with_time_slice(
        _to_intervals(df, keys, measures, "event_time", "event_time"),
        keys,
        "start_time",
    )
    intervals_df = intervals_df.withColumns(
        {
            "opens_slice": F.lag("start_time").over(slice_window).isNull(),
            "closes_slice": F.lead("start_time").over(slice_window).isNull(),
        }
    )
    boundary_flags = {name: (F.max, name) for name in ("opens_slice", "closes_slice")}
    partial_runs_df = _merge_adjacent_intervals(
        intervals_df,
        slice_keys,
        continues_run(slice_keys),
        {**measures, **boundary_flags},
    )
    # Only the first and last runs of a slice can extend across slices. Null their slice to group them
    # by key, while interior runs stay partitioned by slice.
    partial_runs_df = partial_runs_df.withColumn(
        "time_slice", F.expr("if(opens_slice or closes_slice, null, time_slice)")
    )
    runs_df = _merge_adjacent_intervals(
        partial_runs_df,
        slice_keys,
        F.col("opens_slice") & continues_run(slice_keys),
        measures,
    )
    return runs_df.drop("time_slice")


def _with_time_slice(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Add ``time_slice``. Only hot keys get sub-hour slices, which for other keys would be mostly boundary rows."""
    spark = df.sparkSession
    hourly_slice = time_bucket(time_col, MAX_SLICE_SECONDS)
    configured_slice = time_bucket(time_col, get_slice_seconds(spark))
    if get_slice_seconds(spark) >= MAX_SLICE_SECONDS:
        return df.withColumn("time_slice", configured_slice)
    key_hash = F.xxhash64(*keys)
    key_counts_df = (
        df.groupBy(key_hash.alias("busy_key"))
        .count()
        .filter(F.col("count") > get_hot_key_threshold(spark))
    )
    hot_keys_df = (
        key_counts_df.orderBy(F.desc("count"), "busy_key")
        .limit(MAX_HOT_KEYS)
        .drop("count")
    )
    return (
        df.join(F.broadcast(hot_keys_df), key_hash == F.col("busy_key"), "left")
        .withColumn(
            "time_slice",
            F.when(F.isnull("busy_key"), hourly_slice).otherwise(configured_slice),
        )
        .drop("busy_key")
    )


def _to_intervals(
    df: DataFrame, keys: Sequence[str], measures: Measures, start: str, end: str
) -> DataFrame:
    measure_cols = [
        as_column(value).alias(name) for name, (_, value) in measures.items()
    ]
    return df.select(
        *keys,
        F.col(start).alias("start_time"),
        F.col(end).alias("end_time"),
        *measure_cols,
    )


def _build_merge_aggregates(measures: Measures) -> list[Column]:
    return [
        F.expr("min(start_time) as start_time"),
        F.expr("max(end_time) as end_time"),
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()),
    ]


def _preaggregate_by_gap_bucket(
    intervals_df: DataFrame,
    keys: Sequence[str],
    max_gap_seconds: int,
    measures: Measures,
) -> DataFrame:
    bucket = time_bucket("start_time", max_gap_seconds).alias("bucket")
    return intervals_df.groupBy(*keys, bucket).agg(*_build_merge_aggregates(measures))


def _within_gap(keys: Sequence[str], max_gap_seconds: int) -> Column:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("start_time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        seconds_between(F.max("end_time").over(preceding_window), "start_time")
        <= max_gap_seconds
    )


def _merge_adjacent_intervals(
    intervals_df: DataFrame,
    partition_cols: Sequence[str],
    merge_condition: Column,
    measures: Measures,
) -> DataFrame:
    """Merge each interval that satisfies ``merge_condition`` into the previous one in its partition."""
    window = Window.partitionBy(*partition_cols).orderBy("start_time")
    return (
        intervals_df.withColumn("opens_run", F.when(merge_condition, 0).otherwise(1))
        .withColumn("run_no", F.sum("opens_run").over(window))
        .groupBy(*partition_cols, "run_no")
        .agg(*_build_merge_aggregates(measures))
        .drop("run_no")
    )
