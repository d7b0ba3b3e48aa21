"""Aggregate candidates and their duplicate counts into contacts, closest approaches and episodes."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closequarters.functions.clock import seconds_between, time_bucket, utc_day
from closequarters.operators.candidates import (
    as_closeness_struct,
    find_candidates,
    unpack_closest,
    with_contact_columns,
)
from closequarters.operators.pairs import (
    PAIR_KEYS,
    explode_pair_vessels,
    join_vessel_attributes,
)
from closequarters.operators.sequences import sessionize
from closequarters.operators.vessels import fill_missing_names
from closequarters.study import DEFAULT_STUDY, EPISODE_GAP_SECONDS, Study

EPISODE_KEYS = (*PAIR_KEYS, "start_time")
MIDPOINT_COLUMNS = ("collision_time", "collision_lat", "collision_lon")


def find_contacts(points: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Find candidates within contact distance, limiting the search to that radius."""
    radius_nm = min(
        study.physical_collision_distance_nm, study.max_candidate_distance_nm
    )
    return find_candidates(points, replace(study, max_candidate_distance_nm=radius_nm))


def likely_contacts(points: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Return all contacts among named points, with duplicate counts, filled-in names and distance in meters."""
    contacts = with_contact_columns(find_contacts(points, study), study).select(
        *PAIR_KEYS,
        "name_a",
        "name_b",
        "time_a",
        "time_b",
        *MIDPOINT_COLUMNS,
        "time_delta_seconds",
        "distance_nm",
        "distance_meters",
        "copies",
    )
    return fill_missing_names(contacts, points)


def closest_approaches(
    candidates: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each vessel pair's closest candidate, with the pair's ``candidates`` and ``days_met`` counts."""
    pairs = candidates.groupBy(*PAIR_KEYS).agg(
        F.min(as_closeness_struct(candidates)).alias("closest"),
        F.sum("copies").alias("candidates"),
        F.count_distinct(utc_day("collision_time")).alias("days_met"),
    )
    return with_contact_columns(unpack_closest(pairs), study)


def daily_closest_pairs(candidates: DataFrame, pairs_per_day: int = 10) -> DataFrame:
    """Return the top vessel pairs per UTC day, ranked by their closest candidate on that day."""
    ranked = (
        candidates.groupBy(utc_day("collision_time").alias("event_day"), *PAIR_KEYS)
        .agg(F.min(as_closeness_struct(candidates)).alias("closest"))
        # Spark also applies the rank limit before the shuffle, so each day's window partition stays small.
        .withColumn(
            "day_rank",
            F.row_number().over(Window.partitionBy("event_day").orderBy("closest")),
        )
        .filter(F.col("day_rank") <= pairs_per_day)
    )
    return unpack_closest(ranked).select(
        "event_day",
        "day_rank",
        *PAIR_KEYS,
        *MIDPOINT_COLUMNS,
        "time_delta_seconds",
        "distance_nm",
    )


def episodes(
    candidates: DataFrame, max_gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Sessionize candidates into one row per encounter, with its time span, candidate count and closest candidate."""
    aggregations = {
        "candidates": (F.sum, "copies"),
        "closest": (F.min, as_closeness_struct(candidates)),
    }
    sessions = sessionize(
        candidates, PAIR_KEYS, max_gap_seconds, aggregations, start="collision_time"
    )
    return unpack_closest(sessions).withColumn(
        "duration_seconds", seconds_between("start_time", "end_time")
    )


def find_co_traveling_pairs(
    candidates: DataFrame, points: DataFrame, min_minutes: int = 20
) -> DataFrame:
    """Find pairs that each spent at least ``min_minutes`` near the other, with the share of their reporting time."""
    pair_stats = candidates.groupBy(*PAIR_KEYS).agg(
        F.count_distinct(time_bucket("time_a", 60)).alias("minutes_near_a"),
        F.count_distinct(time_bucket("time_b", 60)).alias("minutes_near_b"),
        F.min("collision_time").alias("first_met"),
        F.max("collision_time").alias("last_met"),
    )
    co_traveling_pairs = pair_stats.filter(
        F.least("minutes_near_a", "minutes_near_b") >= min_minutes
    )
    reporting_minutes = points.groupBy("mmsi").agg(
        F.count_distinct(time_bucket("event_time", 60)).alias("minutes")
    )
    return join_vessel_attributes(co_traveling_pairs, reporting_minutes).selectExpr(
        *PAIR_KEYS,
        "minutes_near_a",
        "minutes_near_b",
        "minutes_near_a / minutes_a as share_a",
        "minutes_near_b / minutes_b as share_b",
        "first_met",
        "last_met",
    )


def threshold_sensitivity(
    points: DataFrame,
    distances_nm: Sequence[float] = (0.05, 0.15, 0.25, 0.5, 1.0),
    deltas_seconds: Sequence[int] = (30, 60, 120),
) -> DataFrame:
    """Count candidates, vessel pairs and vessels for every threshold combination, using a single search.

    The search runs at the widest thresholds. Results are pre-aggregated by the tightest thresholds they
    satisfy, then rolled up into the wider ones.
    """
    widest_study = Study(
        max_candidate_distance_nm=max(distances_nm),
        max_time_delta_seconds=max(deltas_seconds),
    )
    threshold_columns = ["max_distance_nm", "max_delta_seconds"]

    def round_up_to_threshold(name: str, thresholds: Sequence[float]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col(name) <= threshold, threshold)
                for threshold in sorted(thresholds)
            )
        ).alias(name)

    def explode_thresholds(df: DataFrame) -> DataFrame:
        df = df.withColumn(
            "max_distance_nm", F.explode(F.lit(sorted(set(distances_nm))))
        )
        return df.withColumn(
            "max_delta_seconds", F.explode(F.lit(sorted(set(deltas_seconds))))
        )

    binned_counts = (
        find_candidates(points, widest_study)
        .groupBy(
            *PAIR_KEYS,
            round_up_to_threshold("distance_nm", distances_nm),
            round_up_to_threshold("time_delta_seconds", deltas_seconds),
        )
        .agg(F.sum("copies").alias("copies"))
    )
    pairs = (
        explode_thresholds(binned_counts)
        .filter(
            "distance_nm <= max_distance_nm and time_delta_seconds <= max_delta_seconds"
        )
        .groupBy(*threshold_columns, *PAIR_KEYS)
        .agg(F.sum("copies").alias("copies"))
    )
    counts = (
        explode_pair_vessels(pairs)
        .groupBy(threshold_columns)
        .agg(
            F.expr("sum(copies) div 2 as candidates"),
            F.expr("count(*) div 2 as vessel_pairs"),
            F.expr("count(distinct mmsi) as vessels"),
        )
    )
    return (
        explode_thresholds(points.sparkSession.range(1))
        .drop("id")
        .join(counts, threshold_columns, "left")
        .fillna(0)
    )
