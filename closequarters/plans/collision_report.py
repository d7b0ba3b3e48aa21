"""Build the collision report from daily report files: a candidate list, two tracks, a map and a summary."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from closequarters.operators.parsing import parse_reports
from closequarters.plans.concurrency import run_concurrently
from closequarters.plans.detection import Detection
from closequarters.sources.report_files import read_report_files
from closequarters.study import DEFAULT_STUDY, Study


class NoEncounterError(RuntimeError):
    """Raised when no two moving vessels came within the study's distance and time thresholds."""


def write_collision_report(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    study: Study = DEFAULT_STUDY,
    in_parts: bool = False,
) -> DataFrame:
    """Overwrite ``candidates``, ``tracks``, ``map`` and ``summary`` under ``output_dir`` and return the summary.

    If there are no candidates, the result is empty. The outputs are still overwritten so that stale
    results from an earlier run cannot be mistaken for current ones.
    """
    detection = Detection.run(
        parse_reports(read_report_files(spark, input_path, in_parts)), study
    )
    write_summary = partial(detection.write_summary, origin={"input": input_path})
    writers = (
        write_summary,
        detection.write_candidates,
        detection.write_tracks,
        detection.write_map,
    )
    summary, *_ = run_concurrently(
        spark, [partial(write, output_dir) for write in writers]
    )
    return summary.filter("mmsi_a is not null")


def run_collision_report(
    spark: SparkSession, input_path: str, output_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Write the report for a glob or folder of CSV files. Raise ``NoEncounterError`` if there is no encounter."""
    summary = write_collision_report(spark, input_path, output_dir, study)
    if summary.isEmpty():
        raise NoEncounterError(
            f"No two moving vessels in {input_path} came within {study.max_candidate_distance_nm} nm and "
            f"{study.max_time_delta_seconds} seconds. Check the period and the area, or widen those limits."
        )
    return summary
