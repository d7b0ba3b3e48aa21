"""Ingestion and incremental table updates. Each query reads its result from the tables it maintains."""

from pyspark.sql import DataFrame, SparkSession

from closequarters.operators.filters import filter_valid_positions
from closequarters.plans.backfill import PairResults
from closequarters.plans.directory import VesselDirectory
from closequarters.plans.increments import DailyEncounters
from closequarters.plans.landing import FileLanding
from closequarters.plans.position_store import PositionStore
from closequarters.queries.inputs import (
    read_archive,
    read_feed_messages,
    unpack_daily_files,
    read_valid_archive,
)
from closequarters.sources import report_files
from closequarters.sources.workspace import new_temp_path
from closequarters.study import DEFAULT_STUDY, Study


def read_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw rows from the daily CSV files, including short, long and malformed lines."""
    return report_files.read_report_files(
        spark, unpack_daily_files(spark, data_dir), in_parts=True
    )


def land_daily_files(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Ingest the daily files into a typed table and a quarantine table, and count outcomes per file."""
    landing = FileLanding(spark, new_temp_path(spark, "landing"), study)
    landing.load(
        report_files.watch_report_files(
            spark, unpack_daily_files(spark, data_dir), in_parts=True
        )
    )
    return landing.ledger()


def merge_feed_into_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Store the archive's positions, merge the feed into them and return the merged table."""
    store = PositionStore(spark, output_dir or new_temp_path(spark, "positions"))
    store.load_archive(read_valid_archive(spark, data_dir, study))
    store.merge_feed(filter_valid_positions(read_feed_messages(spark, data_dir), study))
    return store.read().drop("event_day")


def vessel_directory_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Build the directory of vessel names, types and sizes from the archive, then upsert the feed."""
    directory = VesselDirectory(spark, output_dir or new_temp_path(spark, "directory"))
    directory.upsert(read_valid_archive(spark, data_dir, study))
    directory.upsert(filter_valid_positions(read_feed_messages(spark, data_dir), study))
    return directory.read()


def daily_encounter_increment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Incrementally store the archive's clean points and candidates, and return daily totals."""
    tables = DailyEncounters(spark, output_dir or new_temp_path(spark, "daily"), study)
    tables.catch_up(read_archive(spark, data_dir), days_per_increment=11)
    return tables.daily_totals()


def late_report_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Store the archive's results, backfill reports found only in the feed and return the changes."""
    results = PairResults(spark, output_dir or new_temp_path(spark, "backfill"), study)
    results.build(read_archive(spark, data_dir))
    return results.backfill(read_feed_messages(spark, data_dir))
