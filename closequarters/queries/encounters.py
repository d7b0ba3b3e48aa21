"""Encounter queries built on candidate pairs: episodes, supporting evidence and hotspots."""

from pyspark.sql import DataFrame, SparkSession

from closequarters.analytics import (
    approach,
    avoidance,
    encounters,
    evidence,
    investigation,
    networks,
    risk,
    triage,
)
from closequarters.analytics.encounters import EPISODE_KEYS, MIDPOINT_COLUMNS
from closequarters.operators.candidates import expand_candidates, find_candidates
from closequarters.operators.cleaning import (
    clean_points,
    select_fixes,
    apply_jump_filter,
)
from closequarters.operators.copies import expand_duplicates
from closequarters.operators.nearest import find_nearest_vessels
from closequarters.operators.pairs import PAIR_KEYS
from closequarters.queries.inputs import (
    read_archive,
    load_clean_points,
    find_episodes_from_points,
    stage_clean_points,
    stage_track_steps,
    read_valid_archive,
)
from closequarters.sources.dataset import read_table
from closequarters.sources.workspace import stage
from closequarters.study import DEFAULT_STUDY, Study


def likely_contacts(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return candidates within hull contact distance, with both vessel names and the distance in meters."""
    points = stage_clean_points(spark, data_dir, study, through="name")
    return expand_candidates(encounters.likely_contacts(points, study), points)


def closest_approach_per_pair(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return only the closest approach of each vessel pair, so that no pair dominates the results."""
    return encounters.closest_approaches(
        find_candidates(stage_clean_points(spark, data_dir, study), study), study
    ).select(
        *PAIR_KEYS,
        *MIDPOINT_COLUMNS,
        "time_delta_seconds",
        "distance_nm",
        "likely_physical_collision",
        "candidates",
        "days_met"
    )


def worldwide_close_pairs(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each pair's closest approach worldwide, including across the antimeridian and near the poles."""
    study = study.worldwide()
    points = stage(clean_points(read_archive(spark, data_dir), study, through="lon"))
    return encounters.closest_approaches(find_candidates(points, study), study).select(
        *PAIR_KEYS,
        "candidates",
        "time_a",
        "time_b",
        "lat_a",
        "lon_a",
        "lat_b",
        "lon_b",
        "distance_nm"
    )


def daily_closest_pairs(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the ten closest vessel pairs per day, for daily review."""
    return encounters.daily_closest_pairs(
        find_candidates(stage_clean_points(spark, data_dir, study), study)
    )


def encounter_episodes(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Aggregate candidates into one row per episode, with its time range and closest approach."""
    return find_episodes_from_points(
        stage_clean_points(spark, data_dir, study), study
    ).select(
        *EPISODE_KEYS,
        "end_time",
        "duration_seconds",
        "candidates",
        *MIDPOINT_COLUMNS,
        "distance_nm"
    )


def travel_companions(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find pairs that travel together for at least twenty minutes, such as tows and pair trawlers."""
    points = stage_clean_points(spark, data_dir, study)
    return encounters.find_co_traveling_pairs(find_candidates(points, study), points)


def threshold_sensitivity(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count candidates, pairs and vessels for fifteen combinations of distance and time thresholds."""
    return encounters.threshold_sensitivity(stage_clean_points(spark, data_dir, study))


def nearest_vessel(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each clean position with the nearest other vessel within one mile and one minute."""
    return find_nearest_vessels(stage_clean_points(spark, data_dir, study))


def interpolated_closest_approach(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each pair's minimum simultaneous distance per day, interpolating between reports."""
    return approach.interpolated_closest_approaches(
        load_clean_points(spark, data_dir, study), study
    )


def collision_course_warnings(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each minute in which two vessels were projected to pass dangerously close within ten minutes."""
    return approach.collision_course_warnings(
        load_clean_points(spark, data_dir, study, through="cog"), study
    )


def warning_lead_times(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the lead time of collision course warnings for each episode, to evaluate their usefulness."""
    points = stage_clean_points(spark, data_dir, study, through="cog")
    warnings = approach.collision_course_warnings(points, study)
    return avoidance.warning_lead_times(
        find_episodes_from_points(select_fixes(points), study), warnings
    )


def evasive_maneuvers(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Classify whether each vessel in an episode turned, slowed or held course and speed before the closest approach."""
    episodes = find_episodes_from_points(
        stage_clean_points(spark, data_dir, study), study
    )
    return avoidance.evasive_maneuvers(
        episodes, read_valid_archive(spark, data_dir, study), study
    )


def verify_encounters(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Check each episode for motion before and after, convergence and the absence of position jumps."""
    steps = stage_track_steps(spark, data_dir, study)
    return evidence.verify_episodes(
        find_episodes_from_points(apply_jump_filter(steps, study), study), steps, study
    )


def encounter_geometry(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Classify each episode as head-on, crossing or same-way, and compute the vessels' relative speed."""
    return evidence.encounter_geometry(
        find_episodes_from_points(
            stage_clean_points(spark, data_dir, study, through="name"), study
        )
    )


def hull_clearance(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare each pair's closest approach distance with the lengths of the two vessels."""
    points = stage_clean_points(spark, data_dir, study, through="length_m")
    approaches = encounters.closest_approaches(
        find_candidates(select_fixes(points), study), study
    )
    return evidence.hull_clearance(approaches, points)


def speed_change_at_contact(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Classify whether each vessel slowed, stopped or ceased reporting after a likely contact."""
    episodes = find_episodes_from_points(
        stage_clean_points(spark, data_dir, study), study
    )
    return evidence.speed_change_at_contact(
        episodes, read_valid_archive(spark, data_dir, study), study
    )


def open_water_encounters(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return episodes outside all harbors, where routine berthing does not explain a close approach."""
    episodes = find_episodes_from_points(
        stage_clean_points(spark, data_dir, study), study
    )
    return evidence.open_water_episodes(
        episodes, read_table(spark, data_dir, "harbors")
    )


def contact_triage(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Classify each episode within contact distance as harmless, with a reason, or as a suspected collision."""
    episodes = find_episodes_from_points(
        stage_clean_points(spark, data_dir, study), study
    )
    harbors = read_table(spark, data_dir, "harbors")
    return triage.triage_contacts(
        episodes, read_valid_archive(spark, data_dir, study), harbors, study
    )


def contact_witnesses(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find other vessels near each likely contact that could have witnessed it or assisted."""
    episodes = find_episodes_from_points(
        stage_clean_points(spark, data_dir, study), study
    )
    return investigation.contact_witnesses(
        episodes, read_valid_archive(spark, data_dir, study), study
    )


def collision_rule_scorecard(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Evaluate three fixed collision classification rules against the review verdicts."""
    steps = stage_track_steps(spark, data_dir, study)
    reviews = read_table(spark, data_dir, "encounter_reviews")
    episodes = find_episodes_from_points(apply_jump_filter(steps, study), study)
    return investigation.rule_scorecard(
        episodes, steps, read_valid_archive(spark, data_dir, study), reviews, study
    )


def passes_of_still_vessels(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find close passes of stationary vessels at sea, which detection on moving vessels alone misses."""
    points = stage_clean_points(spark, data_dir, study, through="sog")
    harbors = read_table(spark, data_dir, "harbors")
    return triage.find_stationary_vessel_passes(
        points, read_valid_archive(spark, data_dir, study), harbors, study
    )


def review_case_tracks(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return both vessels' clean points within ten minutes of each review case."""
    reviews = read_table(spark, data_dir, "encounter_reviews")
    tracks = stage(
        evidence.review_case_tracks(
            reviews, load_clean_points(spark, data_dir, study, through="name"), study
        )
    )
    return expand_duplicates(tracks)


def encounter_hotspots(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the episode count and traffic-normalized episode rate per grid cell."""
    points = stage_clean_points(spark, data_dir, study)
    return risk.encounter_hotspots(
        find_episodes_from_points(points, study), points, study
    )


def encounters_by_ship_type(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Aggregate encounter counts and distances by pair of ship types."""
    points = stage_clean_points(spark, data_dir, study, through="ship_type")
    return risk.encounters_by_ship_type(
        find_episodes_from_points(select_fixes(points), study), points, study
    )


def vessel_encounter_exposure(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Summarize each vessel's episodes, contacts and encountered vessels relative to its distance traveled."""
    steps = stage_track_steps(spark, data_dir, study)
    return risk.vessel_exposure(
        find_episodes_from_points(apply_jump_filter(steps, study), study), steps, study
    )


def contact_groups(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Group vessels into connected components of likely contacts, to identify fleets that work together."""
    return networks.contact_groups(
        encounters.find_contacts(stage_clean_points(spark, data_dir, study), study)
    )


def multi_vessel_incidents(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Merge concurrent episodes into incidents involving three or more vessels, such as rescues."""
    return networks.multi_vessel_incidents(
        find_episodes_from_points(stage_clean_points(spark, data_dir, study), study)
    )


def hotspot_regions(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Merge adjacent grid cells with high episode counts into hotspot regions of arbitrary shape."""
    return networks.hotspot_regions(
        find_episodes_from_points(stage_clean_points(spark, data_dir, study), study)
    )
