"""Flag events for manual review: suspected collisions, and passes of stationary vessels that detection misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closequarters.analytics.encounters import EPISODE_KEYS, MIDPOINT_COLUMNS
from closequarters.analytics.evidence import speed_change_at_contact
from closequarters.functions.clock import utc_day
from closequarters.functions.columns import first_failed_check
from closequarters.functions.geo import distance_key
from closequarters.operators.candidates import is_contact
from closequarters.operators.cleaning import POSITION_KEYS
from closequarters.operators.filters import in_area
from closequarters.operators.harbors import with_harbor
from closequarters.operators.proximity import close_pairs
from closequarters.sources.workspace import stage
from closequarters.study import DEFAULT_STUDY, Study

# Vessels that stay close for at least this long are assumed to be operating together.
CO_TRAVEL_SECONDS = 900
# Slowing to this fraction of the prior speed or less indicates a possible impact.
IMPACT_SPEED_RATIO = 0.5


def triage_contacts(
    episodes: DataFrame,
    valid_reports: DataFrame,
    harbors: DataFrame,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Classify each episode within contact distance by the first benign explanation that applies.

    The ``assessment`` is 'in_harbor', 'in_company' or 'sailed_on'. If none applies, because a vessel
    slowed sharply or stopped reporting afterwards, it is 'suspected_collision'.
    """
    contacts = stage(episodes.filter(is_contact(study)))
    post_contact_stats = (
        speed_change_at_contact(contacts, valid_reports, study)
        .groupBy(*EPISODE_KEYS)
        .agg(
            F.min("speed_ratio").alias("least_speed_ratio"),
            F.expr("bool_or(reports_after = 0) as fell_silent"),
        )
    )
    contact_details = contacts.select(
        *EPISODE_KEYS, "duration_seconds", *MIDPOINT_COLUMNS, "distance_nm"
    )
    collision_checks = {
        "in_harbor": F.isnull("harbor_id"),
        "in_company": F.col("duration_seconds") < CO_TRAVEL_SECONDS,
        "sailed_on": F.col("fell_silent")
        | (F.col("least_speed_ratio") <= IMPACT_SPEED_RATIO),
    }
    return (
        with_harbor(contact_details, harbors, "collision_lat", "collision_lon")
        .join(post_contact_stats, list(EPISODE_KEYS))
        .withColumn(
            "assessment", first_failed_check(collision_checks, "suspected_collision")
        )
    )


def find_stationary_vessel_passes(
    points: DataFrame,
    valid_reports: DataFrame,
    harbors: DataFrame,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Return each vessel's closest daily approach to each stationary vessel in the area, excluding harbors.

    Detection only pairs moving vessels, so it misses collisions with anchored ones. This joins clean points
    to stationary reports using the same thresholds. Stationary vessels are never compared with each other.
    """
    is_stationary = (F.col("sog") >= 0) & (F.col("sog") < study.min_sog_knots)
    stationary_reports = (
        valid_reports.filter(is_stationary & in_area(study))
        .select(*POSITION_KEYS)
        .distinct()
    )
    stationary_at_sea = stage(
        with_harbor(stationary_reports, harbors)
        .filter("harbor_id is null")
        .drop("harbor_id")
    )
    pairs = close_pairs(
        stationary_at_sea,
        study.max_candidate_distance_nm,
        study.max_time_delta_seconds,
        seekers=points.select(*POSITION_KEYS, "sog"),
    )
    approach = F.struct(
        distance_key("distance_nm"),
        "event_time_a",
        "lat_a",
        "lon_a",
        "sog_a",
        "distance_nm",
    )
    return (
        pairs.groupBy(utc_day("event_time_a").alias("event_day"), "mmsi_a", "mmsi_b")
        .agg(F.min(approach).alias("closest"))
        .selectExpr(
            "event_day",
            "mmsi_a as moving_mmsi",
            "mmsi_b as still_mmsi",
            *(
                f"closest.{name}_a as {name}"
                for name in ("event_time", "lat", "lon", "sog")
            ),
            "closest.distance_nm",
        )
    )
