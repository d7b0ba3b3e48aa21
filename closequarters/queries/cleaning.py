"""Queries for each stage of cleaning the archive, from raw text to clean points."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from closequarters.operators import filters, recursive_gate
from closequarters.operators.cleaning import (
    follows_short_gap,
    compute_moving_steps_in_blocks,
    passes_gate,
    expand_steps,
)
from closequarters.operators.copies import COPIES_PER_BLOCK
from closequarters.queries.inputs import (
    read_archive,
    load_clean_points,
    read_valid_archive,
)
from closequarters.study import DEFAULT_STUDY, Study


def parse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every archived report into twelve typed columns, with nulls for malformed values."""
    return read_archive(spark, data_dir)


def valid_positions(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return reports with a timestamp in the study period, a nine-digit MMSI and valid coordinates."""
    return read_valid_archive(spark, data_dir, study)


def area_box(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return valid reports in the study circle's bounding box, a cheap prefilter for the area check."""
    return read_valid_archive(spark, data_dir, study).filter(filters.in_area_box(study))


def distance_to_center(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return every valid report with its distance from the study's center, to help choose a radius."""
    return filters.with_center_distance(
        read_valid_archive(spark, data_dir, study), study
    )


def area_positions(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return valid reports inside the study circle, with their distance from its center."""
    return filters.with_center_distance(
        filters.filter_area_positions(read_archive(spark, data_dir), study), study
    )


def moving_positions(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return reports in the study area whose speed and status both indicate the vessel was under way."""
    return filters.with_center_distance(
        filters.filter_moving_positions(read_archive(spark, data_dir), study), study
    )


def track_steps(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each moving report with the time, distance and implied speed since the vessel's previous one."""
    return expand_steps(
        compute_moving_steps_in_blocks(read_archive(spark, data_dir), study),
        study,
        most_copies=COPIES_PER_BLOCK,
    )


def clean_positions(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return moving reports that pass the jump filter. These are the input to all encounter analysis."""
    clean_steps = compute_moving_steps_in_blocks(
        read_archive(spark, data_dir), study
    ).filter(passes_gate(study))
    return expand_steps(clean_steps, study, most_copies=COPIES_PER_BLOCK)


def clean_positions_keep_short_gaps(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return clean points plus flagged reports after short gaps, preserving tracks of frequently reporting vessels."""
    study = replace(study, keep_short_gaps=True)
    clean_steps = compute_moving_steps_in_blocks(
        read_archive(spark, data_dir), study
    ).filter(passes_gate(study))
    flagged_steps = clean_steps.withColumn("short_gap", follows_short_gap(study))
    return expand_steps(
        flagged_steps, study, most_copies=COPIES_PER_BLOCK, keep=["short_gap"]
    )


def clean_count(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the number of clean points as a single row."""
    return load_clean_points(spark, data_dir, study).selectExpr(
        "coalesce(sum(copies), 0) as clean_points"
    )


def recursive_jump_gate(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Filter moving reports by comparing each with the last accepted one, so a jump drops only the outlier."""
    return recursive_gate.apply_recursive_jump_filter(
        filters.filter_moving_positions(read_archive(spark, data_dir), study), study
    )
