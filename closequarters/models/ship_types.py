"""Infer undeclared ship types from speed, turning, location and reporting interval features."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closequarters.functions.clock import seconds_between, time_bucket, utc_day
from closequarters.functions.geo import course_difference, is_valid_course
from closequarters.models.classifier import (
    build_feature_columns,
    classify,
    assign_split,
    train_classifier,
)
from closequarters.operators.cleaning import get_track_columns
from closequarters.operators.filters import in_area
from closequarters.operators.tracks import deduplicate_per_second, with_adjacent_fixes
from closequarters.operators.vessels import UNDEFINED_TYPE, get_vessel_types
from closequarters.sources.workspace import stage
from closequarters.study import DEFAULT_STUDY, SILENCE_SECONDS, Study

SPEED_BANDS_KNOTS = (1, 3, 5, 7, 9, 11, 13, 15, 18, 22, 55)
INTERVAL_BANDS_SECONDS = (0, 15, 45, 75, 150, 600)

_VESSEL_AGGREGATES = {
    "reports": "count(*)",
    "days": "count(distinct event_day)",
    "reports_per_trip": f"count(*) / (1 + count_if(gap > {SILENCE_SECONDS}))",
    "share_still": "avg(int(sog < 1))",
    "share_in_area": "avg(int(inside))",
    "share_by_day": "avg(int(hour between 7 and 16))",
    "mean_sog": "avg(moving_sog)",
    "sog_spread": "stddev_pop(moving_sog)",
    "top_sog": "max(moving_sog)",
    "mean_turn": "avg(turn)",
    "share_turning": "avg(int(turn > 5))",
    "mean_speed_change": "avg(speed_change)",
    "mean_lat": "avg(if(inside, lat + 90, null))",
    "mean_lon": "avg(if(inside, lon + 180, null))",
    "lat_spread": "stddev_pop(if(inside, lat, null))",
    "lon_spread": "stddev_pop(if(inside, lon, null))",
    **{
        f"share_to_{high}_knots": f"avg(int(moving_sog >= {low} and moving_sog < {high}))"
        for low, high in pairwise(SPEED_BANDS_KNOTS)
    },
    **{
        f"share_to_{high}_seconds": f"avg(int(gap >= {low} and gap < {high}))"
        for low, high in pairwise(INTERVAL_BANDS_SECONDS)
    },
}
FEATURES = list(_VESSEL_AGGREGATES)


def build_motion_features(
    valid_reports: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute ``FEATURES`` for each vessel using only its timestamps, positions, speeds and courses."""
    fixes = deduplicate_per_second(
        valid_reports.select("mmsi", *get_track_columns("cog"))
    )
    is_moving = F.col("sog").between(study.min_sog_knots, study.max_sog_knots)
    gap = seconds_between("previous.event_time", "event_time")
    is_continuous = (
        is_moving
        & (gap <= INTERVAL_BANDS_SECONDS[-1])
        & F.col("previous.sog").between(0, study.max_sog_knots)
    )
    has_valid_turn = (
        is_continuous & is_valid_course("cog") & is_valid_course("previous.cog")
    )
    fix_features = with_adjacent_fixes(fixes).withColumns(
        {
            "event_day": utc_day("event_time"),
            "hour": F.pmod(time_bucket("event_time", 3600), F.lit(24)),
            "inside": in_area(study),
            "gap": gap,
            "moving_sog": F.when(is_moving, F.col("sog")),
            "turn": F.when(has_valid_turn, course_difference("cog", "previous.cog")),
            "speed_change": F.when(
                is_continuous, F.abs(F.col("sog") - F.col("previous.sog"))
            ),
        }
    )
    return fix_features.groupBy("mmsi").agg(*build_feature_columns(_VESSEL_AGGREGATES))


def infer_ship_types(
    points: DataFrame, valid_reports: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Predict a ship type for every vessel with a clean point, training on the declared types in the 'train' split."""
    vessels = stage(
        points.select("mmsi")
        .distinct()
        .join(get_vessel_types(points), "mmsi", "left")
        .join(build_motion_features(valid_reports, study), "mmsi")
        .withColumn("split", assign_split("mmsi", F.col("ship_type")))
    )
    model = train_classifier(
        vessels.filter("split = 'train'").withColumnRenamed("ship_type", "label"),
        "mmsi",
        FEATURES,
    )
    return classify(model, vessels).selectExpr(
        "mmsi",
        f"coalesce(ship_type, '{UNDEFINED_TYPE}') as declared_type",
        "split",
        "predicted as predicted_type",
        "confidence",
    )
