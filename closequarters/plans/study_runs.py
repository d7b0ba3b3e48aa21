"""Run detection for every stored parameter set, writing separate outputs for each."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, fields
from datetime import UTC, datetime, timedelta
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closequarters.functions.geo import wrap_degrees
from closequarters.operators.candidates import LAST_CANDIDATE_TRACK_COLUMN
from closequarters.operators.cleaning import get_track_columns
from closequarters.operators.copies import deduplicate_with_counts
from closequarters.operators.filters import in_area_box, is_under_way, is_valid
from closequarters.plans.concurrency import run_concurrently
from closequarters.plans.detection import Detection
from closequarters.sources.sinks import create_empty_df
from closequarters.sources.workspace import staged
from closequarters.study import Study

RESULT_SCHEMA = (
    "run_id bigint, mmsi_a bigint, name_a string, mmsi_b bigint, name_b string, collision_time timestamp, "
    "collision_latitude double, collision_longitude double, distance_nm double, distance_meters double, "
    "time_delta_seconds bigint, likely_physical_collision boolean, clean_points_processed bigint, "
    "candidate_pairs_reported bigint, candidates_found bigint, track_points bigint"
)
# Bounds of years 1 to 9999 in epoch microseconds. Every report timestamp falls in this range.
FIRST_MICROS = -62_135_596_800_000_000
LAST_MICROS = 253_402_300_799_999_999

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StudyRun:
    """A configured run. With invalid parameters, ``problem`` holds the error and ``study`` is an empty placeholder."""

    run_id: int
    run_name: str
    study: Study
    problem: str | None = None


def load_study_runs(table: DataFrame) -> list[StudyRun]:
    """Collect the ``study_runs`` configuration table, which has one row per job to run."""
    epoch = datetime.fromtimestamp(0, UTC)
    param_names = [field.name for field in fields(Study) if field.name in table.columns]

    def parse_run(row: Mapping) -> StudyRun:
        start, end = (
            epoch + timedelta(microseconds=row[name])
            for name in ("start_time", "end_time")
        )
        try:
            return StudyRun(
                row["run_id"],
                row["run_name"],
                Study(start, end, **{name: row[name] for name in param_names}),
            )
        except ValueError as error:
            _log.warning("Run %s finds nothing: %s", row["run_id"], error)
            return StudyRun(
                row["run_id"], row["run_name"], Study(start, start), str(error)
            )

    def to_clamped_micros(name: str) -> Column:
        return F.greatest(
            F.least(F.unix_micros(name), F.lit(LAST_MICROS)), F.lit(FIRST_MICROS)
        )

    normalized = table.withColumns(
        {
            "start_time": to_clamped_micros("start_time"),
            "end_time": to_clamped_micros("end_time"),
            "center_lon": wrap_degrees(F.col("center_lon")),
        }
    )
    return [parse_run(row) for row in normalized.collect()]


def run_studies(reports: DataFrame, runs: list[StudyRun], output_dir: str) -> DataFrame:
    """Overwrite each run's outputs in ``run-<id>`` under ``output_dir``, and return one summary per run.

    The reports are scanned once, filtered to the rows any run could use, and deduplicated with counts.
    Each run then cleans them separately, because a report's predecessor depends on the run's own filters.
    """
    empty_results = create_empty_df(reports.sparkSession, RESULT_SCHEMA)
    if not runs:
        return empty_results
    matches_any_run = reduce(
        or_,
        (
            is_valid(run.study) & is_under_way(run.study) & in_area_box(run.study)
            for run in runs
        ),
    )
    counted = deduplicate_with_counts(
        reports.filter(matches_any_run).select(
            "mmsi", *get_track_columns(LAST_CANDIDATE_TRACK_COLUMN), "nav_status"
        )
    )
    with staged(counted) as shared_reports:
        results = run_concurrently(
            reports.sparkSession,
            [partial(_run_study, shared_reports, run, output_dir) for run in runs],
        )
    return reduce(DataFrame.unionByName, results, empty_results)


def _run_study(counted: DataFrame, run: StudyRun, output_dir: str) -> DataFrame:
    run_dir = f"{output_dir}/run-{run.run_id}"
    detection, candidates_found = Detection.run_and_count(counted, run.study)
    detection.write_candidates(run_dir)
    tracks = detection.write_tracks(run_dir)
    summary = detection.write_summary(
        run_dir,
        {
            "run_id": run.run_id,
            "run_name": run.run_name,
            **({"problem": run.problem} if run.problem else {}),
        },
        candidates_found,
        tracks.selectExpr("count(*) as track_points"),
    )
    return summary.withColumn("run_id", F.lit(run.run_id))
