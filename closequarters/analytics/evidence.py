"""Evidence for individual encounters: track verification, encounter geometry and post-contact behavior."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closequarters.analytics.encounters import EPISODE_KEYS, MIDPOINT_COLUMNS
from closequarters.functions.clock import MICROS_PER_SECOND
from closequarters.functions.geo import (
    course_difference,
    distance_key,
    is_valid_course,
    haversine_nm,
    velocity_knots,
)
from closequarters.functions.text import whole_number
from closequarters.operators.candidates import is_contact
from closequarters.operators.cleaning import is_jump, passes_gate
from closequarters.operators.harbors import with_harbor, with_nearest_harbor
from closequarters.operators.intervals import (
    prefilter_points_by_bucket,
    join_points_in_window,
)
from closequarters.operators.pairs import (
    PAIR_KEYS,
    explode_pair_vessels,
    join_vessel_attributes,
)
from closequarters.operators.vessels import get_vessel_lengths
from closequarters.sources.workspace import stage
from closequarters.study import DEFAULT_STUDY, Study

SAME_DIRECTION_DEGREES = 45
HEAD_ON_DEGREES = 170


def verify_episodes(
    episodes: DataFrame, steps: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute verification flags for each episode from both vessels' surrounding track steps.

    An episode is verified if both vessels have clean points before and after their closest reports, neither
    track has a position jump, and their initial distance exceeds their closest distance.
    """
    # Aggregate to one row per vessel and second to bound the join fan-out, even for high-volume MMSIs.
    steps_per_second = steps.groupBy("mmsi", "event_time").agg(
        F.min(F.when(passes_gate(study), F.struct("lat", "lon"))).alias("clean"),
        F.max(is_jump(study)).alias("jumped"),
    )
    episode_columns = [*EPISODE_KEYS, "collision_time", "distance_nm"]
    episode_vessels = explode_pair_vessels(
        episodes.select(*episode_columns, "time_a", "time_b")
    )
    steps_in_window = join_points_in_window(
        episode_vessels,
        steps_per_second,
        "collision_time",
        study.trajectory_seconds,
        "left",
    )

    def build_track_aggregations(side: str) -> list[Column]:
        clean_time = f"if(mmsi = mmsi_{side} and clean is not null, event_time, null)"
        return [
            F.expr(f"count_if({clean_time} < time_{side}) > 0 as before_{side}"),
            F.expr(f"count_if({clean_time} > time_{side}) > 0 as after_{side}"),
            F.expr(f"min_by(clean.lat, {clean_time}) as first_lat_{side}"),
            F.expr(f"min_by(clean.lon, {clean_time}) as first_lon_{side}"),
        ]

    initial_distance = haversine_nm(
        "first_lat_a", "first_lon_a", "first_lat_b", "first_lon_b"
    )
    checks = {
        "moving_before": F.expr("before_a and before_b"),
        "moving_after": F.expr("after_a and after_b"),
        "jump_free": F.expr("jumps = 0"),
        "converging": F.coalesce(
            distance_key(initial_distance) > distance_key("distance_nm"), F.lit(False)
        ),
    }
    return (
        steps_in_window.groupBy(episode_columns)
        .agg(
            *build_track_aggregations("a"),
            *build_track_aggregations("b"),
            F.count_if("jumped").alias("jumps"),
        )
        .withColumns(checks)
        .selectExpr(*episode_columns, *checks, f"{' and '.join(checks)} as verified")
    )


def encounter_geometry(episodes: DataFrame) -> DataFrame:
    """Classify each episode as same-direction, crossing or head-on from the courses at its closest candidate."""
    has_valid_courses = is_valid_course("cog_a") & is_valid_course("cog_b")
    (east_a, north_a), (east_b, north_b) = velocity_knots(
        "sog_a", "cog_a"
    ), velocity_knots("sog_b", "cog_b")
    difference = F.col("course_difference")
    situation = (
        F.when(difference.isNull(), "unknown")
        .when(difference <= SAME_DIRECTION_DEGREES, "same_way")
        .when(difference >= HEAD_ON_DEGREES, "head_on")
        .otherwise("crossing")
    )
    return episodes.withColumn(
        "course_difference",
        F.when(has_valid_courses, F.round(course_difference("cog_a", "cog_b"), 6)),
    ).select(
        *EPISODE_KEYS,
        "distance_nm",
        difference,
        situation.alias("situation"),
        F.when(has_valid_courses, F.hypot(east_a - east_b, north_a - north_b)).alias(
            "relative_speed_knots"
        ),
    )


def hull_clearance(approaches: DataFrame, points: DataFrame) -> DataFrame:
    """Compare each pair's closest approach with half the sum of the two vessels' lengths."""
    return (
        join_vessel_attributes(approaches, get_vessel_lengths(points))
        .select(
            *PAIR_KEYS, "collision_time", "distance_meters", "length_m_a", "length_m_b"
        )
        .withColumn("reach_meters", F.expr("(length_m_a + length_m_b) / 2"))
        .withColumn("hulls_may_touch", F.expr("distance_meters <= reach_meters"))
    )


def speed_change_at_contact(
    episodes: DataFrame, valid_reports: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each vessel's mean speed before and after each episode within contact distance.

    Speeds come from all valid reports, because cleaning would filter out stopped vessels.
    """
    episode_vessels = stage(
        explode_pair_vessels(episodes.filter(is_contact(study))).select(
            *EPISODE_KEYS, "mmsi", "collision_time"
        )
    )
    per_second_totals = (
        prefilter_points_by_bucket(
            valid_reports, episode_vessels, "collision_time", study.trajectory_seconds
        )
        .filter(F.col("sog").between(0, study.max_sog_knots))
        .groupBy("mmsi", "event_time")
        .agg(F.count("*").alias("reports"), F.sum("sog").alias("sog_total"))
    )
    phases = {
        "before": "event_time <= collision_time",
        "after": "event_time > collision_time",
    }
    phase_totals = [
        F.expr(f"sum(if({condition}, {name}, 0)) as {name}_{phase}")
        for name in ("reports", "sog_total")
        for phase, condition in phases.items()
    ]
    return (
        join_points_in_window(
            episode_vessels,
            per_second_totals,
            "collision_time",
            study.trajectory_seconds,
            "left",
        )
        .groupBy(episode_vessels.columns)
        .agg(*phase_totals)
        .withColumns(
            {
                f"mean_sog_{phase}": F.try_divide(
                    f"sog_total_{phase}", f"reports_{phase}"
                )
                for phase in phases
            }
        )
        .withColumn("speed_ratio", F.try_divide("mean_sog_after", "mean_sog_before"))
        .drop("sog_total_before", "sog_total_after")
    )


def open_water_episodes(episodes: DataFrame, harbors: DataFrame) -> DataFrame:
    """Return episodes outside all harbors, each with its nearest harbor."""
    position_columns = ("collision_lat", "collision_lon")
    episodes_with_harbor = with_harbor(
        episodes.select(*EPISODE_KEYS, *MIDPOINT_COLUMNS, "distance_nm"),
        harbors,
        *position_columns,
    )
    return with_nearest_harbor(
        episodes_with_harbor.filter("harbor_id is null").drop("harbor_id"),
        harbors,
        *position_columns,
    )


def review_cases(reviews: DataFrame) -> DataFrame:
    """Explode each review into one row per distinct ``mmsi``, parsed as in reports, with ``party`` 0 or 1."""
    vessels = F.array_distinct(
        F.array(whole_number("mmsi_one"), whole_number("mmsi_two"))
    )
    return reviews.select(
        "review_id", "case_time", F.posexplode(vessels).alias("party", "mmsi")
    )


def review_case_tracks(
    reviews: DataFrame, points: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the points of each review's vessels around its ``case_time``, with duplicate counts."""
    offset = F.floor(
        (F.unix_micros("event_time") - F.unix_micros("case_time")) / MICROS_PER_SECOND
    )
    return join_points_in_window(
        review_cases(reviews), points, "case_time", study.trajectory_seconds
    ).select(
        "review_id",
        "mmsi",
        "name",
        "event_time",
        offset.alias("offset_seconds"),
        "lat",
        "lon",
        "sog",
        "cog",
        "copies",
    )
