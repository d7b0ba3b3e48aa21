"""Compute clean points and candidates in daily increments, with the same result as a full batch run."""

import logging
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closequarters.functions.clock import utc_day
from closequarters.operators.candidates import (
    CANDIDATE_COLUMNS,
    LAST_CANDIDATE_TRACK_COLUMN,
    CANDIDATE_SCHEMA,
    expand_candidates,
    find_candidates,
)
from closequarters.operators.cleaning import (
    FIX_SCHEMA,
    STEP_ROW_SCHEMA,
    to_counted_reports,
    get_latest_fixes,
    passes_gate,
    expand_steps,
    compute_track_steps,
)
from closequarters.operators.copies import get_max_copies
from closequarters.operators.filters import filter_moving_positions
from closequarters.sources.sinks import read_or_empty, overwrite_partitions
from closequarters.sources.versioned import SnapshotTable
from closequarters.sources.workspace import staged
from closequarters.study import DEFAULT_STUDY, Study

_log = logging.getLogger(__name__)


class DailyEncounters:
    """The ``clean_points`` and ``candidates`` tables in a folder, both partitioned by ``event_day``.

    The only state carried between increments is each vessel's latest moving fix. Committing that state,
    versioned by the ordinal of the increment's last day, also marks its days as complete. An increment
    that fails before the commit can safely be retried.
    """

    def __init__(
        self, spark: SparkSession, folder: str, study: Study = DEFAULT_STUDY
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._study = study
        self._last_fixes = SnapshotTable(spark, f"{folder}/last_fixes", FIX_SCHEMA)

    def first_unfinished_day(self) -> date:
        latest_version = self._last_fixes.latest_version()
        return (
            self._study.start.date()
            if latest_version is None
            else date.fromordinal(latest_version + 1)
        )

    def extend(self, reports: DataFrame) -> None:
        """Append full UTC days of parsed reports, in date order. Reports for completed days are ignored."""
        start = _start_of_day(self.first_unfinished_day())
        moving_reports = filter_moving_positions(reports, self._study).filter(
            F.col("event_time") >= F.lit(start)
        )
        previous_fixes = self._last_fixes.read()
        with staged(
            compute_track_steps(to_counted_reports(moving_reports), previous_fixes)
        ) as steps:
            last_day = steps.agg(F.max(utc_day("event_time"))).first()[0]
            if last_day is None:
                _log.info(
                    "No moving reports since %s for %s", start.date(), self._folder
                )
                return
            clean_steps = steps.filter(passes_gate(self._study))
            self._store(
                "clean_points",
                expand_steps(clean_steps, self._study, get_max_copies(clean_steps)),
                "event_time",
            )
            self._store(
                "candidates",
                self._candidates_from(start, clean_steps),
                F.greatest("time_a", "time_b"),
            )
            self._last_fixes.replace(
                get_latest_fixes(steps, previous_fixes), version=last_day.toordinal()
            )
        _log.info(
            "Finished the days from %s to %s in %s",
            start.date(),
            last_day,
            self._folder,
        )

    def catch_up(self, reports: DataFrame, days_per_increment: int) -> None:
        """Process a backlog of full days in increments, so that a failure loses at most one increment of work."""
        first_day = self.first_unfinished_day()
        last_day = self._study.end.date()
        with staged(filter_moving_positions(reports, self._study)) as backlog:
            for ordinal in range(
                first_day.toordinal(), last_day.toordinal() + 1, days_per_increment
            ):
                end = _start_of_day(date.fromordinal(ordinal + days_per_increment))
                self.extend(backlog.filter(F.col("event_time") < F.lit(end)))

    def clean_points(self) -> DataFrame:
        return self._finished("clean_points", STEP_ROW_SCHEMA)

    def candidates(self) -> DataFrame:
        """Return the stored candidates, where ``event_day`` is the day of each pair's later report."""
        return self._finished("candidates", CANDIDATE_SCHEMA)

    def daily_totals(self) -> DataFrame:
        """Return point, candidate and vessel pair counts and minimum distance per completed day with clean points."""
        point_totals = (
            self.clean_points()
            .groupBy("event_day")
            .agg(F.count("*").alias("clean_points"))
        )
        candidate_totals = (
            self.candidates()
            .groupBy("event_day")
            .agg(
                F.count("*").alias("candidates"),
                F.count_distinct("mmsi_a", "mmsi_b").alias("vessel_pairs"),
                F.min("distance_nm").alias("min_distance_nm"),
            )
        )
        return point_totals.join(candidate_totals, "event_day", "left").fillna(
            0, ["candidates", "vessel_pairs"]
        )

    def _candidates_from(self, start: datetime, clean_steps: DataFrame) -> DataFrame:
        """Find candidates involving a new point. The other point may be a stored one from just before midnight."""
        lookback_start = start - timedelta(seconds=self._study.max_time_delta_seconds)
        in_lookback = (F.col("event_day") >= lookback_start.date()) & (
            F.col("event_time") >= F.lit(lookback_start)
        )
        lookback_points = to_counted_reports(
            self.clean_points().filter(in_lookback), LAST_CANDIDATE_TRACK_COLUMN
        )
        points = lookback_points.unionByName(
            clean_steps.select(lookback_points.columns)
        )
        candidates = find_candidates(points, self._study).filter(
            F.greatest("time_a", "time_b") >= F.lit(start)
        )
        return expand_candidates(
            candidates.select(*CANDIDATE_COLUMNS, "copies"), points
        )

    def _store(self, table: str, df: DataFrame, time_col: Column | str) -> None:
        overwrite_partitions(
            df.withColumn("event_day", utc_day(time_col)),
            f"{self._folder}/{table}",
            ["event_day"],
        )

    def _finished(self, table: str, schema: str) -> DataFrame:
        df = read_or_empty(
            self._spark, f"{self._folder}/{table}", f"{schema}, event_day date"
        )
        return df.filter(F.col("event_day") < self.first_unfinished_day())


def _start_of_day(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)
