"""Queries that replay the full recorded feed through a streaming job."""

from pyspark.sql import DataFrame, SparkSession

from closequarters.sources.dataset import read_table
from closequarters.sources.workspace import new_temp_path
from closequarters.streaming.detection import (
    LiveAlerts,
    LiveCleaning,
    LiveEpisodes,
    LiveTopEncounters,
)
from closequarters.streaming.feed import FeedJob
from closequarters.streaming.landing import FeedLanding
from closequarters.streaming.monitoring import (
    AreaTraffic,
    LatestPositions,
    SilenceAlerts,
)
from closequarters.study import DEFAULT_STUDY, Study


def stream_land_feed(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Deduplicate the feed, ingest on-time messages and quarantine invalid, early or late ones."""
    return _replay_feed(FeedLanding, spark, data_dir, study)


def stream_clean_positions(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Clean streamed positions, applying the jump filter in event-time order regardless of arrival order."""
    return _replay_feed(LiveCleaning, spark, data_dir, study)


def stream_encounter_alerts(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Emit an alert for each close pair of streamed clean points from two different vessels."""
    return _replay_feed(LiveAlerts, spark, data_dir, study)


def stream_top_encounters(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Maintain a running list of the 100 alerts with the smallest distance."""
    return _replay_feed(LiveTopEncounters, spark, data_dir, study)


def stream_encounter_episodes(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Emit one row per encounter episode instead of one alert per pair of reports."""
    return _replay_feed(LiveEpisodes, spark, data_dir, study)


def stream_latest_position(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the latest known position of each vessel."""
    return _replay_feed(LatestPositions, spark, data_dir, study)


def stream_area_traffic(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count messages and vessels in the study area over ten-minute sliding windows."""
    return _replay_feed(AreaTraffic, spark, data_dir, study)


def stream_silence_alerts(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Emit the last message of each vessel under way that then stops reporting for over 30 minutes."""
    return _replay_feed(SilenceAlerts, spark, data_dir, study)


def _replay_feed(
    job: type[FeedJob], spark: SparkSession, data_dir: str, study: Study
) -> DataFrame:
    return job(spark, new_temp_path(spark, "stream"), study).replay(
        read_table(spark, data_dir, "ais_feed")
    )
