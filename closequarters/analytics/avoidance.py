"""Collision avoidance analysis: warning lead times and evasive maneuvers before an encounter."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closequarters.analytics.encounters import EPISODE_KEYS, MIDPOINT_COLUMNS
from closequarters.functions.clock import seconds_between, time_bucket
from closequarters.functions.geo import course_difference, is_valid_course, haversine_nm
from closequarters.operators.cleaning import POSITION_KEYS
from closequarters.operators.intervals import (
    prefilter_points_by_bucket,
    join_points_in_window,
)
from closequarters.operators.pairs import PAIR_KEYS, explode_pair_vessels
from closequarters.operators.tracks import deduplicate_per_second
from closequarters.sources.workspace import stage
from closequarters.study import DEFAULT_STUDY, Study

# Thresholds at which a turn or a slowdown is readily apparent to the other vessel.
EVASIVE_TURN_DEGREES = 20
EVASIVE_SPEED_RATIO = 0.5


def warning_lead_times(
    episodes: DataFrame, warnings: DataFrame, lookback_minutes: int = 10
) -> DataFrame:
    """Count each episode's collision course warnings in the whole minutes before its closest approach.

    ``lead_seconds`` is measured from the end of the first warning's minute, the earliest time the warning
    could be raised. It is null for episodes with no warnings.
    """
    episode_details = episodes.select(*EPISODE_KEYS, "collision_time", "distance_nm")
    collision_minute = time_bucket("collision_time", 60)
    bucketed_warnings = warnings.select(
        *PAIR_KEYS, time_bucket("minute_start", 60).alias("minute"), "minute_start"
    )
    return (
        episode_details.withColumn(
            "minute",
            F.explode(
                F.sequence(collision_minute - lookback_minutes, collision_minute - 1)
            ),
        )
        .join(bucketed_warnings, [*PAIR_KEYS, "minute"], "left")
        .groupBy(episode_details.columns)
        .agg(
            F.count("minute_start").alias("warnings"),
            F.max(seconds_between("minute_start", "collision_time") - 60).alias(
                "lead_seconds"
            ),
        )
    )


def evasive_maneuvers(
    episodes: DataFrame, valid_reports: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Measure each vessel's deviation from its initial course and speed, per episode.

    Uses valid reports in the ``trajectory_minutes`` up to the closest approach, because cleaning would
    filter out stops. Implausibly distant reports are excluded, and a stationary vessel's course is ignored.
    A metric is null unless a report under way is followed by another report to compare it with.
    ``took_action`` is false only if both metrics show that the vessel held its course and speed.
    """
    window_seconds = study.trajectory_seconds
    episode_vessel_keys = [*EPISODE_KEYS, "mmsi"]
    episode_vessels = stage(
        explode_pair_vessels(episodes).select(
            *EPISODE_KEYS, "distance_nm", "mmsi", *MIDPOINT_COLUMNS
        )
    )
    is_under_way = F.col("sog") >= study.min_sog_knots
    plausible_reports = (
        prefilter_points_by_bucket(
            valid_reports, episode_vessels, "collision_time", window_seconds
        )
        .filter(F.col("sog").between(0, study.max_sog_knots))
        .select(
            *POSITION_KEYS,
            "sog",
            F.when(is_under_way & is_valid_course("cog"), F.col("cog")).alias("cog")
        )
    )
    hours = (
        seconds_between("event_time", "collision_time")
        + float(study.max_time_delta_seconds)
    ) / 3600
    max_distance_nm = (
        study.max_candidate_distance_nm + hours * study.max_jump_speed_knots
    )
    preceding_window = (
        Window.partitionBy(episode_vessel_keys)
        .orderBy("event_time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_cog, first_sog = (
        F.first(F.when(is_under_way, F.col(name)), True).over(preceding_window)
        for name in ("cog", "sog")
    )
    deviations = (
        join_points_in_window(
            episode_vessels,
            deduplicate_per_second(plausible_reports),
            "collision_time",
            window_seconds,
            after=False,
        )
        .filter(
            haversine_nm("lat", "lon", "collision_lat", "collision_lon")
            <= max_distance_nm
        )
        .withColumns(
            {
                "turn": course_difference("cog", first_cog),
                "speed_kept": F.try_divide("sog", first_sog),
            }
        )
        .groupBy(episode_vessel_keys)
        .agg(
            F.round(F.max("turn"), 6).alias("greatest_turn"),
            F.min("speed_kept").alias("least_speed_kept"),
        )
    )
    took_action = (F.col("greatest_turn") >= EVASIVE_TURN_DEGREES) | (
        F.col("least_speed_kept") <= EVASIVE_SPEED_RATIO
    )
    return episode_vessels.join(deviations, episode_vessel_keys, "left").select(
        *EPISODE_KEYS,
        "distance_nm",
        "mmsi",
        "greatest_turn",
        "least_speed_kept",
        took_action.alias("took_action")
    )
