"""Detection queries for candidates, closest encounters and collision reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closequarters.operators.candidates import (
    CANDIDATE_COLUMNS,
    LAST_CANDIDATE_TRACK_COLUMN,
    expand_candidates,
    find_candidates,
)
from closequarters.operators.maps import build_encounter_maps
from closequarters.operators.pairs import PAIR_KEYS
from closequarters.operators.tracks import build_encounter_paths, get_encounter_tracks
from closequarters.plans.collision_report import write_collision_report
from closequarters.plans.detection import Detection
from closequarters.plans.study_runs import load_study_runs, run_studies
from closequarters.queries.inputs import (
    read_archive,
    stage_clean_points,
    unpack_daily_files,
)
from closequarters.sources.dataset import read_table
from closequarters.sources.workspace import new_temp_path
from closequarters.study import DEFAULT_STUDY, Study


def collision_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Run the full job on the daily CSV files. Write candidates, tracks, map and summary, and return the summary."""
    output_dir = output_dir or new_temp_path(spark, "collision-report")
    return write_collision_report(
        spark, unpack_daily_files(spark, data_dir), output_dir, study, in_parts=True
    )


def closest_encounter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Return the archive's closest encounter between moving vessels (empty if none), and write it as JSON."""
    detection = Detection.run(read_archive(spark, data_dir), study)
    return detection.write_summary(
        output_dir or new_temp_path(spark, "closest")
    ).filter("mmsi_a is not null")


def encounter_summary(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the closest encounter with the ``parameters`` that produced it, without writing a report."""
    detection = Detection.run(read_archive(spark, data_dir), study)
    return detection.summary().withColumn("parameters", detection.parameters())


def top_encounters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Return the 100 closest pairs of reports from different vessels, ranked, and write them as CSV."""
    detection = Detection.run(read_archive(spark, data_dir), study)
    detection.write_candidates(output_dir or new_temp_path(spark, "top"))
    return detection.top


def closest_encounter_tracks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Return both vessels' clean points within ten minutes of the closest encounter, and write them as CSV."""
    return Detection.run(read_archive(spark, data_dir), study).write_tracks(
        output_dir or new_temp_path(spark, "tracks")
    )


def trajectory_window(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return both vessels' clean points within ten minutes of each of the 100 closest encounters."""
    detection = Detection.run(read_archive(spark, data_dir), study)
    return detection.tracks(detection.top)


def top_encounter_paths(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the tracks around the 100 closest encounters as one ordered, labeled path per encounter and vessel."""
    detection = Detection.run(read_archive(spark, data_dir), study)
    return build_encounter_paths(
        get_encounter_tracks(detection.top, detection.points, study)
    )


def top_encounter_maps(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return GeoJSON maps of the 100 closest encounters, each with both tracks, endpoints and the closest approach."""
    detection = Detection.run(read_archive(spark, data_dir), study)
    return build_encounter_maps(detection.top, detection.points, study).withColumn(
        "geojson", F.to_json("geojson")
    )


def study_run_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a report and return a summary row for every stored parameter set."""
    runs = load_study_runs(read_table(spark, data_dir, "study_runs"))
    return run_studies(
        read_archive(spark, data_dir),
        runs,
        output_dir or new_temp_path(spark, "study-runs"),
    )


def encounter_candidates(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return every pair of clean points from different vessels within 60 seconds and 0.25 nautical miles."""
    points = stage_clean_points(spark, data_dir, study, LAST_CANDIDATE_TRACK_COLUMN)
    return expand_candidates(
        find_candidates(points, study).select(*CANDIDATE_COLUMNS, "copies"), points
    )


def proximity_pairs(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each vessel pair that came into proximity, with its number of candidate report pairs."""
    candidates = find_candidates(stage_clean_points(spark, data_dir, study), study)
    return candidates.groupBy(*PAIR_KEYS).agg(F.sum("copies").alias("candidates"))
