"""Verdict classifier for reviewed encounters, using both vessels' motion around the case time.

Vessels that meet intentionally stay close at similar speeds and are often tugs, pilots or trawlers. A
near miss appears as a close pass with a sharp turn, and a contact as a close pass with a loss of speed.
"""

from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closequarters.analytics.evidence import review_cases
from closequarters.functions.clock import seconds_between
from closequarters.functions.geo import (
    chart_position,
    course_difference,
    is_valid_course,
    velocity_knots,
)
from closequarters.models.classifier import (
    build_feature_columns,
    classify,
    assign_split,
    train_classifier,
)
from closequarters.operators.cleaning import get_track_columns
from closequarters.operators.intervals import (
    prefilter_points_by_bucket,
    join_points_in_window,
)
from closequarters.operators.tracks import deduplicate_per_second
from closequarters.sources.files import SharedPath
from closequarters.sources.workspace import stage
from closequarters.study import DEFAULT_STUDY, Study

WORKING_TYPES = ("tug", "pilot", "fishing")

_VESSEL_AGGREGATES = {
    "reports": "count(*)",
    "sog_before": "avg(if(offset < -60, sog, null))",
    "sog_after": "avg(if(offset > 60, sog, null))",
    "speed_kept": "try_divide(avg(if(offset > 60, sog, null)), avg(if(offset < -60, sog, null)))",
    "sog_spread": "stddev_pop(sog)",
    "sharpest_turn": "max(turn)",
    "course_spread": "1 - hypot(avg(sin(radians(cog))), avg(cos(radians(cog))))",
    **{ship_type: f"max(int({ship_type}))" for ship_type in WORKING_TYPES},
    "least_separation": "min(separation)",
    "mean_separation": "avg(separation)",
    "first_separation": "min_by(separation, if(separation is null, null, offset))",
    "last_separation": "max_by(separation, if(separation is null, null, offset))",
    "share_close": "avg(int(separation < 0.25))",
    "relative_speed": "avg(relative_speed)",
    "course_apart": "avg(course_apart)",
}
# Take the min and max across both vessels so features do not depend on the order they were entered in.
_CASE_AGGREGATES = {
    f"{agg}_{name}": f"{agg}({name})"
    for name in _VESSEL_AGGREGATES
    for agg in ("min", "max")
}
FEATURES = list(_CASE_AGGREGATES)


def build_case_features(
    reviews: DataFrame, valid_reports: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Add ``FEATURES`` to each review. All are -1 (missing) if neither vessel has a report near the case time."""
    cases = review_cases(reviews)
    ship_type = F.lower(F.trim("ship_type"))
    sanitized_reports = (
        prefilter_points_by_bucket(
            valid_reports, cases, "case_time", study.trajectory_seconds
        )
        .withColumns(
            {
                "sog": F.when(
                    F.col("sog").between(0, study.max_sog_knots), F.col("sog")
                ),
                "cog": F.when(is_valid_course("cog"), F.col("cog")),
            }
        )
        .select(
            "mmsi",
            *get_track_columns("cog"),
            *((ship_type == name).alias(name) for name in WORKING_TYPES),
        )
    )
    # One row per vessel per second caps each case at a few thousand rows, even for high-volume MMSIs.
    deduplicated = deduplicate_per_second(
        sanitized_reports, *(F.max(name).alias(name) for name in WORKING_TYPES)
    )
    case_points = join_points_in_window(
        cases, deduplicated, "case_time", study.trajectory_seconds
    )
    features = (
        _with_relative_motion(case_points)
        .groupBy("review_id", "mmsi")
        .agg(*(F.expr(sql).alias(name) for name, sql in _VESSEL_AGGREGATES.items()))
        .groupBy("review_id")
        .agg(*build_feature_columns(_CASE_AGGREGATES))
    )
    return reviews.join(features, "review_id", "left").fillna(-1, FEATURES)


def _with_relative_motion(case_points: DataFrame) -> DataFrame:
    """Compare each report with the other vessel's latest report, extrapolated by dead reckoning."""
    preceding_window = (
        Window.partitionBy("review_id")
        .orderBy("event_time", "mmsi")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    report = F.struct(*get_track_columns("cog"))
    is_vessel_a = F.col("party") == 0
    previous_a = F.last(F.when(is_vessel_a, report), ignorenulls=True).over(
        preceding_window
    )
    previous_b = F.last(F.when(~is_vessel_a, report), ignorenulls=True).over(
        preceding_window
    )
    paired = case_points.withColumns(
        {
            "own": F.when(is_vessel_a, previous_a).otherwise(previous_b),
            "other": F.when(is_vessel_a, previous_b).otherwise(previous_a),
        }
    )
    hours = seconds_between("other.event_time", "event_time") / 3600
    east, north = chart_position("other.lat", "other.lon", "lat", "lon")
    own_east, own_north = velocity_knots("sog", "cog")
    other_east, other_north = velocity_knots("other.sog", "other.cog")
    return paired.withColumns(
        {
            "offset": seconds_between("case_time", "event_time"),
            "turn": course_difference("cog", "own.cog"),
            "separation": F.hypot(
                east + F.zeroifnull(other_east * hours),
                north + F.zeroifnull(other_north * hours),
            ),
            "relative_speed": F.hypot(other_east - own_east, other_north - own_north),
            "course_apart": course_difference("cog", "other.cog"),
        }
    )


def train_verdict_model(
    reviews: DataFrame,
    valid_reports: DataFrame,
    model_path: str,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Fit on the 'train' split, save the next model version under ``model_path`` and score all reviews."""
    cases = stage(
        build_case_features(reviews, valid_reports, study).withColumn(
            "split", assign_split("review_id", F.col("verdict"))
        )
    )
    training_data = cases.filter("split = 'train'").withColumnRenamed(
        "verdict", "label"
    )
    model = train_classifier(training_data, "review_id", FEATURES)
    if model is not None:
        spark = reviews.sparkSession
        temp_path = f"{model_path}/_draft-{uuid4().hex}"
        model.save(temp_path)
        SharedPath(spark, temp_path).move_to(
            f"{model_path}/{_get_latest_version(spark, model_path) + 1}"
        )
    return classify(model, cases).selectExpr(
        "review_id", "split", "predicted as predicted_verdict", "confidence"
    )


def predict_verdicts(
    reviews: DataFrame,
    valid_reports: DataFrame,
    model_path: str,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Score new cases with the latest model that ``train_verdict_model`` saved under ``model_path``."""
    model = PipelineModel.load(
        f"{model_path}/{_get_latest_version(reviews.sparkSession, model_path)}"
    )
    predictions = classify(model, build_case_features(reviews, valid_reports, study))
    return predictions.selectExpr(
        "review_id", "predicted as predicted_verdict", "confidence"
    )


def _get_latest_version(spark: SparkSession, model_path: str) -> int:
    return max(
        (
            int(name)
            for name in SharedPath(spark, model_path).names()
            if name.isdecimal()
        ),
        default=0,
    )
