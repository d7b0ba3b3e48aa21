"""Approximate aggregations using mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession

from closequarters.analytics import estimates
from closequarters.operators.candidates import find_candidates
from closequarters.operators.cleaning import compute_moving_steps
from closequarters.queries.inputs import (
    read_archive,
    stage_clean_points,
    read_valid_archive,
)
from closequarters.sources.dataset import read_table
from closequarters.sources.workspace import new_temp_path
from closequarters.study import DEFAULT_STUDY, Study


def approx_vessels_per_cell(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Estimate daily and monthly distinct vessel counts per grid cell from stored daily sketches."""
    sketches = estimates.VesselCountSketches(
        spark, output_dir or new_temp_path(spark, "vessel-counts")
    )
    sketches.add_days(read_valid_archive(spark, data_dir, study))
    return sketches.by_day_and_month()


def approx_step_quantiles(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate reporting interval and implied speed quantiles per transmitter type, to tune the jump filter."""
    return estimates.step_quantiles(
        compute_moving_steps(read_archive(spark, data_dir), study)
    )


def approx_separation_quantiles(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate daily passing distance quantiles, to show how unusual a given separation is."""
    return estimates.separation_quantiles(
        find_candidates(stage_clean_points(spark, data_dir, study), study)
    )


def approx_heavy_transmitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: MMSIs that each account for at least 0.1% of archived reports."""
    return estimates.find_frequent_transmitters(
        read_table(spark, data_dir, "ais_reports")
    )
