"""Backfill stored encounter results with late-arriving reports that are missing from the archive."""

import logging
import math
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closequarters.functions.clock import SECONDS_PER_DAY, add_seconds, utc_day
from closequarters.functions.geo import distance_key
from closequarters.operators.candidates import find_candidates
from closequarters.operators.cleaning import (
    FIX_SCHEMA,
    POSITION_KEYS,
    apply_jump_filter,
    compute_track_steps,
)
from closequarters.operators.filters import (
    filter_area_positions,
    is_under_way,
    filter_moving_positions,
)
from closequarters.operators.pairs import PAIR_KEYS
from closequarters.sources.versioned import (
    DayPartitionedTable,
    SnapshotTable,
    get_distinct_days,
)
from closequarters.sources.workspace import stage
from closequarters.study import DEFAULT_STUDY, Study

_log = logging.getLogger(__name__)

_DAY_PAIR_KEYS = ["event_day", *PAIR_KEYS]
# Number of hash buckets for vessel ids. Bounds the size of the broadcast list of affected buckets.
VESSEL_GROUPS = 2**20


class PairResults:
    """Candidate count and minimum distance per day and vessel pair.

    The folder also stores the archive's positions in the study area and the clean points the results
    are derived from, so a backfill never reads the raw archive. It re-cleans only vessels with a new
    report and the few in the same hash buckets (see ``VESSEL_GROUPS``), whose points are unchanged.
    Candidates are recomputed only for days affected by a changed clean point.
    """

    SCHEMA = "event_day date, mmsi_a bigint, mmsi_b bigint, candidates bigint, distance_nm double"

    def __init__(
        self, spark: SparkSession, folder: str, study: Study = DEFAULT_STUDY
    ) -> None:
        self._study = study
        self._archived = SnapshotTable(
            spark, f"{folder}/archived", f"{FIX_SCHEMA}, copies bigint"
        )
        self._added = SnapshotTable(
            spark, f"{folder}/added", f"msg_id bigint, {FIX_SCHEMA}"
        )
        self._points = DayPartitionedTable(
            spark,
            f"{folder}/clean_points",
            f"{FIX_SCHEMA}, copies bigint, event_day date",
        )
        self._results = DayPartitionedTable(spark, f"{folder}/results", self.SCHEMA)

    def build(self, archive: DataFrame) -> None:
        """Rebuild all tables from the archive's parsed reports."""
        # Positions with no under-way report get zero copies, but are kept to record that the archive has them.
        moving_copies = F.count_if(is_under_way(self._study)).alias("copies")
        self._archived.replace(
            filter_area_positions(archive, self._study)
            .groupBy(*POSITION_KEYS)
            .agg(moving_copies)
        )
        self._added.replace(self._added.read().limit(0))
        self._points.replace(self._cleaned(self._archived.read()))
        self._results.replace(self._totals(self._points.read()))

    def backfill(self, messages: DataFrame) -> DataFrame:
        """Add parsed messages whose position is missing from the archive, and return the changed results.

        A new report can also invalidate a clean point by becoming its predecessor. Clean points are
        overwritten last, so an interrupted backfill detects the same changes when it is retried.
        """
        archived = self._archived.read()
        incoming = filter_moving_positions(messages, self._study).select(
            "msg_id", *POSITION_KEYS
        )
        missing = stage(
            incoming.distinct().join(archived, list(POSITION_KEYS), "left_anti")
        )
        self._added.replace(self._added.read().unionByName(missing).distinct())

        bucket = F.pmod(F.xxhash64("mmsi"), F.lit(VESSEL_GROUPS))
        affected_buckets = stage(
            missing.select(bucket.alias("vessel_group")).distinct()
        )

        def filter_affected_vessels(df: DataFrame) -> DataFrame:
            # Broadcast to avoid skew: a shuffle join would sort and aggregate a hot key's positions in one task.
            return df.join(
                F.broadcast(affected_buckets),
                bucket == F.col("vessel_group"),
                "left_semi",
            )

        added = (
            self._added.read().groupBy(*POSITION_KEYS).agg(F.count("*").alias("copies"))
        )
        new_points = self._cleaned(filter_affected_vessels(archived.unionByName(added)))
        retractions = filter_affected_vessels(self._points.read()).withColumn(
            "copies", -F.col("copies")
        )
        deltas = stage(_apply_count_deltas(new_points, retractions))

        point_days = get_distinct_days(deltas)
        result_days = self._days_in_reach(deltas)
        points = stage(
            _apply_count_deltas(
                self._points.read(self._with_neighbors(result_days)), deltas
            )
        )
        new_results = stage(
            self._totals(points).filter(F.col("event_day").isin(result_days))
        )
        old_results = self._results.read(result_days)
        if point_days:
            self._results.replace(new_results, result_days)
            self._points.replace(
                points.filter(F.col("event_day").isin(point_days)), point_days
            )
        _log.info("Late reports changed the clean points of %d days", len(point_days))
        return _diff_results(old_results, new_results)

    def read(self) -> DataFrame:
        return self._results.read()

    def _cleaned(self, counted: DataFrame) -> DataFrame:
        points = apply_jump_filter(
            compute_track_steps(counted.filter("copies > 0")), self._study
        )
        return points.withColumn("event_day", utc_day("event_time"))

    def _totals(self, points: DataFrame) -> DataFrame:
        return (
            find_candidates(points.drop("event_day"), self._study)
            .groupBy(utc_day("collision_time").alias("event_day"), *PAIR_KEYS)
            .agg(
                F.sum("copies").alias("candidates"),
                F.min("distance_nm").alias("distance_nm"),
            )
        )

    def _days_in_reach(self, points: DataFrame) -> set[date]:
        """Return the day partitions that could hold a candidate involving any of these points."""
        margin_seconds = self._study.max_time_delta_seconds
        days = F.sequence(
            utc_day(add_seconds("event_time", -margin_seconds)),
            utc_day(add_seconds("event_time", margin_seconds)),
        )
        return get_distinct_days(points.select(F.explode(days).alias("event_day")))

    def _with_neighbors(self, days: Collection[date]) -> set[date]:
        """Return the days whose points can contribute to a candidate in the given day partitions."""
        margin_days = math.ceil(self._study.max_time_delta_seconds / SECONDS_PER_DAY)
        return {
            day + timedelta(days=offset)
            for day in days
            for offset in range(-margin_days, margin_days + 1)
        }


def _apply_count_deltas(counted: DataFrame, deltas: DataFrame) -> DataFrame:
    grouped = counted.unionByName(deltas).groupBy(*POSITION_KEYS, "event_day")
    return grouped.agg(F.sum("copies").alias("copies")).filter("copies != 0")


def _diff_results(old: DataFrame, new: DataFrame) -> DataFrame:
    def prefix_metrics(results: DataFrame, prefix: str) -> DataFrame:
        return results.withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in ("candidates", "distance_nm")}
        )

    distance_changed = distance_key("old_distance_nm") != distance_key(
        "new_distance_nm"
    )
    change_kind = "case when old_candidates = 0 then 'added' when new_candidates = 0 then 'withdrawn' else 'revised' end"
    return (
        prefix_metrics(old, "old")
        .join(prefix_metrics(new, "new"), _DAY_PAIR_KEYS, "full")
        .fillna(0, ["old_candidates", "new_candidates"])
        .filter(F.expr("old_candidates != new_candidates") | distance_changed)
        .selectExpr(
            *_DAY_PAIR_KEYS,
            f"{change_kind} as change_kind",
            "old_candidates",
            "new_candidates",
            "old_distance_nm",
            "new_distance_nm",
        )
    )
