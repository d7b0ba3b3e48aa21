"""Queries that train a model on a subset of the data and apply it to the rest."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from closequarters.analytics.voyages import voyages
from closequarters.models.forecast import backtest
from closequarters.models.motion import score_motion_anomalies
from closequarters.models.patterns import cluster_voyages
from closequarters.models.ship_types import infer_ship_types
from closequarters.models.verdicts import train_verdict_model
from closequarters.queries.inputs import (
    load_clean_points,
    stage_clean_points,
    read_valid_archive,
)
from closequarters.sources.dataset import read_table
from closequarters.sources.workspace import new_temp_path
from closequarters.study import DEFAULT_STUDY, Study

# Models with a time-based train/test split hold out the end of the study period.
HOLDOUT_PERIOD = timedelta(days=7)


def review_verdict_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Predict a verdict for each reviewed or open case, and save the model for future cases."""
    reviews = read_table(spark, data_dir, "encounter_reviews")
    valid_reports = read_valid_archive(spark, data_dir, study)
    return train_verdict_model(
        reviews,
        valid_reports,
        output_dir or new_temp_path(spark, "verdict-model"),
        study,
    )


def ship_type_model(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Infer each vessel's type from its motion and return it with the declared type, if any."""
    points = stage_clean_points(spark, data_dir, study, through="ship_type")
    return infer_ship_types(points, read_valid_archive(spark, data_dir, study), study)


def position_forecast_model(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return ten-minute position forecasts and their errors for each vessel and minute of the holdout week."""
    return backtest(
        load_clean_points(spark, data_dir, study, through="cog"),
        study.end - HOLDOUT_PERIOD,
        study,
    )


def traffic_pattern_clusters(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Cluster voyages into eight traffic patterns."""
    return cluster_voyages(
        voyages(load_clean_points(spark, data_dir, study, through="sog"))
    )


def unusual_motion_scores(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute speed and course anomaly scores for each vessel and day of the holdout week."""
    return score_motion_anomalies(
        load_clean_points(spark, data_dir, study, through="cog"),
        (study.end - HOLDOUT_PERIOD).date(),
    )
