"""Data quality and vessel identity queries."""

from pyspark.sql import DataFrame, SparkSession

from closequarters.analytics import identities, quality, untangle
from closequarters.operators import vessels
from closequarters.operators.cleaning import compute_moving_steps
from closequarters.operators.filters import filter_valid_positions
from closequarters.operators.parsing import parse_reports
from closequarters.queries.inputs import (
    read_archive,
    load_clean_points,
    read_valid_archive,
)
from closequarters.sources.dataset import read_table
from closequarters.study import DEFAULT_STUDY, Study


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null, blank, unparseable and most frequent values per raw column, to validate incoming data."""
    return quality.profile_raw_columns(read_table(spark, data_dir, "ais_reports"))


def cleaning_funnel(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count the rows and vessels remaining after each cleaning rule, so that every report is accounted for."""
    return quality.cleaning_funnel(read_archive(spark, data_dir), study)


def jump_gate_audit(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Summarize rows kept and dropped by the jump filter per vessel, to detect faulty and hidden transmitters."""
    return quality.audit_jump_filter(
        compute_moving_steps(read_archive(spark, data_dir), study, through="lon"), study
    )


def deduplicate_reports(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Deduplicate valid reports by vessel and second, recording the number of copies and whether they conflict."""
    return quality.deduplicate_reports(read_valid_archive(spark, data_dir, study))


def reporting_gaps(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find reporting gaps of over 30 minutes for vessels under way, during which an encounter could be missed."""
    return quality.reporting_gaps(read_valid_archive(spark, data_dir, study), study)


def feed_delay_by_receiver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure latency per shore receiver, to determine how long streaming detection must wait for late data."""
    return quality.feed_delay_by_receiver(read_table(spark, data_dir, "ais_feed"))


def vessel_names(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the most frequent name in each vessel's clean points, as a fallback for reports without one."""
    return vessels.get_vessel_names(
        load_clean_points(spark, data_dir, study, through="name")
    )


def vessel_name_history(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each MMSI's names with their validity intervals, to label past encounters correctly."""
    return identities.name_history(read_valid_archive(spark, data_dir, study))


def identity_clashes(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find MMSIs and days with enough impossible position jumps to imply multiple transmitters."""
    return identities.find_identity_conflicts(
        read_valid_archive(spark, data_dir, study), study
    )


def split_shared_identities(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Assign each position of a shared MMSI to the track of one physical vessel."""
    reports = parse_reports(
        read_table(spark, data_dir, "ais_reports"), keep=["callsign"]
    )
    return untangle.split_shared_identities(
        filter_valid_positions(reports, study), study
    )
