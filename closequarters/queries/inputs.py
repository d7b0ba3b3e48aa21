"""Input helpers shared by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from closequarters.analytics.encounters import episodes
from closequarters.operators.candidates import find_candidates
from closequarters.operators.cleaning import clean_points, compute_moving_steps
from closequarters.operators.filters import filter_valid_positions
from closequarters.operators.parsing import parse_reports
from closequarters.sources.dataset import read_table
from closequarters.sources.files import SharedPath
from closequarters.sources.report_files import unpack_report_files
from closequarters.sources.workspace import new_temp_path, stage
from closequarters.study import DEFAULT_STUDY, Study


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all archived reports and parse them into typed columns."""
    return parse_reports(read_table(spark, data_dir, "ais_reports"))


def read_valid_archive(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    return filter_valid_positions(read_archive(spark, data_dir), study)


def read_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all recorded feed messages and parse them into typed columns, keeping ``msg_id``."""
    return parse_reports(read_table(spark, data_dir, "ais_feed"), keep=["msg_id"])


def unpack_daily_files(spark: SparkSession, data_dir: str) -> str:
    """Write the daily CSVs in ``ais_file_lines`` as part files to a temporary directory and return its path."""
    temp_dir = new_temp_path(spark, "report-files")
    unpack_report_files(read_table(spark, data_dir, "ais_file_lines"), temp_dir)
    SharedPath(spark, temp_dir).remove_at_exit()
    return temp_dir


def load_clean_points(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    through: str = "lon",
) -> DataFrame:
    """Load the archive's clean points with duplicate counts and the track sort columns up to ``through``."""
    return clean_points(read_archive(spark, data_dir), study, through)


def stage_clean_points(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    through: str = "lon",
) -> DataFrame:
    """Materialize the result of ``load_clean_points`` for queries that read it more than once."""
    return stage(load_clean_points(spark, data_dir, study, through))


def stage_track_steps(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Materialize the archive's track steps before the jump filter, for queries that also need the rejected rows."""
    return stage(
        compute_moving_steps(read_archive(spark, data_dir), study, through="lon")
    )


def find_episodes_from_points(
    points: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    return episodes(find_candidates(points, study))
