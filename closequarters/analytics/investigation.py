"""Contact investigation: find witness vessels and evaluate collision detection rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closequarters.analytics.encounters import EPISODE_KEYS, MIDPOINT_COLUMNS
from closequarters.analytics.evidence import speed_change_at_contact, verify_episodes
from closequarters.analytics.triage import IMPACT_SPEED_RATIO
from closequarters.functions.clock import seconds_between, add_seconds
from closequarters.functions.columns import evaluate_once
from closequarters.functions.geo import distance_key, haversine_nm
from closequarters.functions.text import whole_number
from closequarters.operators.candidates import is_contact
from closequarters.operators.cleaning import POSITION_KEYS
from closequarters.operators.grid import (
    explode_to_cells,
    place_extents,
    point_extents,
    time_extent,
)
from closequarters.operators.intervals import join_containing_intervals
from closequarters.operators.pairs import PAIR_KEYS
from closequarters.sources.workspace import stage
from closequarters.study import DEFAULT_STUDY, Study

RULES = ("distance", "verified", "both_slowed")
# Confusion matrix: ``flagged`` is the rule's prediction and ``positive`` means the review verdict is 'contact'.
OUTCOMES = {
    "true_positives": "flagged and positive",
    "false_positives": "flagged and not positive",
    "false_negatives": "not flagged and positive",
    "true_negatives": "not flagged and not positive",
}


def contact_witnesses(
    episodes: DataFrame,
    valid_reports: DataFrame,
    study: Study = DEFAULT_STUDY,
    radius_nm: float = 2.0,
) -> DataFrame:
    """List the other vessels within ``radius_nm`` of each contact episode, nearest first.

    Any valid report within ``trajectory_minutes`` counts, including those from anchored vessels. Each report
    maps to one grid cell; only the much smaller contacts side of the join is exploded to multiple cells.
    """
    contacts = stage(
        episodes.filter(is_contact(study)).select(*EPISODE_KEYS, *MIDPOINT_COLUMNS)
    )
    window_seconds = study.trajectory_seconds
    contact_second = F.unix_seconds("collision_time")
    report_second = F.unix_seconds("event_time")
    cell_nm = max(3 * radius_nm, 1.0)
    bucket_seconds = max(2 * window_seconds, 60)
    search_extents = place_extents("collision_lat", "collision_lon", radius_nm, cell_nm)
    contact_cells = explode_to_cells(
        contacts,
        [
            *search_extents,
            time_extent(
                contact_second - window_seconds,
                contact_second + window_seconds,
                bucket_seconds,
            ),
        ],
    )
    report_cells = explode_to_cells(
        valid_reports.select(*POSITION_KEYS),
        [
            *point_extents("lat", "lon", cell_nm),
            time_extent(report_second, report_second, bucket_seconds),
        ],
    )
    witness_struct = F.struct(
        distance_key("distance_nm"), "event_time", "mmsi", "distance_nm"
    )
    witnesses = (
        report_cells.drop("guest_bits")
        .join(contact_cells, "cell")
        .filter("mmsi not in (mmsi_a, mmsi_b)")
        .filter(
            F.abs(seconds_between("collision_time", "event_time")) <= window_seconds
        )
        .select(
            "*",
            evaluate_once(
                distance_nm=haversine_nm("lat", "lon", "collision_lat", "collision_lon")
            ),
        )
        .filter(F.col("distance_nm") <= radius_nm)
        .groupBy(*EPISODE_KEYS, "mmsi")
        .agg(F.min(witness_struct).alias("first"))
        .groupBy(*EPISODE_KEYS)
        .agg(
            F.sort_array(F.collect_list("first"))["mmsi"].alias("witnesses"),
            F.min("first").alias("nearest"),
        )
    )
    return contacts.join(witnesses, list(EPISODE_KEYS), "left").selectExpr(
        *EPISODE_KEYS,
        "collision_time",
        "bigint(size(coalesce(witnesses, array()))) as witness_count",
        "coalesce(witnesses, array()) as witnesses",
        "nearest.event_time as nearest_time",
        "nearest.distance_nm as nearest_distance_nm",
    )


def rule_scorecard(
    episodes: DataFrame,
    steps: DataFrame,
    valid_reports: DataFrame,
    reviews: DataFrame,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Compute the confusion matrix, precision and recall of each rule in ``RULES`` against review verdicts.

    'distance' flags every contact as a collision, 'verified' those that ``verify_episodes`` confirms, and
    'both_slowed' those after which each vessel lost most of its speed or stopped reporting. A review counts as
    flagged if its vessel pair has a flagged episode within ``trajectory_minutes`` of its ``case_time``.
    """
    contacts = stage(episodes.filter(is_contact(study)))
    slowed_condition = (
        f"reports_after = 0 or round(speed_ratio, 9) <= {IMPACT_SPEED_RATIO}"
    )
    slowdown_flags = (
        speed_change_at_contact(contacts, valid_reports, study)
        .groupBy(*EPISODE_KEYS)
        .agg(F.expr(f"bool_and(coalesce({slowed_condition}, false)) as both_slowed"))
    )
    verification_flags = verify_episodes(contacts, steps, study).selectExpr(
        *EPISODE_KEYS, "true as distance", "verified"
    )
    flagged_episodes = stage(
        contacts.join(verification_flags, list(EPISODE_KEYS))
        .join(slowdown_flags, list(EPISODE_KEYS))
        .unpivot([*EPISODE_KEYS, "end_time"], list(RULES), "rule_name", "flagged")
        .filter("flagged")
    )
    mmsis = whole_number("mmsi_one"), whole_number("mmsi_two")
    labeled_reviews = reviews.filter("verdict is not null").withColumns(
        {"mmsi_a": F.least(*mmsis), "mmsi_b": F.greatest(*mmsis)}
    )
    interval_bounds = add_seconds("start_time", -study.trajectory_seconds), add_seconds(
        "end_time", study.trajectory_seconds
    )
    matches = stage(
        join_containing_intervals(
            labeled_reviews, "case_time", flagged_episodes, *interval_bounds, PAIR_KEYS
        ).select(*EPISODE_KEYS, "rule_name", "review_id")
    )

    exploded_rules = F.explode(F.lit(list(RULES))).alias("rule_name")
    flagged_reviews = matches.selectExpr(
        "review_id", "rule_name", "true as flagged"
    ).distinct()
    review_outcomes = labeled_reviews.select(
        "review_id", F.expr("verdict = 'contact' as positive"), exploded_rules
    ).join(flagged_reviews, ["review_id", "rule_name"], "left")
    reviewed_episodes = matches.selectExpr(
        *EPISODE_KEYS, "rule_name", "true as reviewed"
    ).distinct()
    episode_review_status = flagged_episodes.drop("flagged").join(
        reviewed_episodes, [*EPISODE_KEYS, "rule_name"], "left"
    )
    counts = (
        reviews.sparkSession.range(1)
        .select(exploded_rules)
        .unionByName(review_outcomes.fillna(False, "flagged"), allowMissingColumns=True)
        .unionByName(
            episode_review_status.fillna(False, "reviewed"), allowMissingColumns=True
        )
        .groupBy("rule_name")
        .agg(
            F.expr("count(reviewed) as flagged_episodes"),
            F.expr("count_if(not reviewed) as unreviewed_episodes"),
            *(
                F.expr(f"count_if({condition}) as {name}")
                for name, condition in OUTCOMES.items()
            ),
        )
    )
    return counts.selectExpr(
        "*",
        "try_divide(true_positives, true_positives + false_positives) as precision_score",
        "try_divide(true_positives, true_positives + false_negatives) as recall_score",
    )
