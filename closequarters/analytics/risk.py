"""Episode aggregates by location, ship type and vessel, with rates normalized by traffic volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closequarters.functions.clock import time_bucket
from closequarters.functions.geo import map_cell
from closequarters.operators.candidates import is_contact
from closequarters.operators.cleaning import passes_gate
from closequarters.operators.pairs import (
    PAIR_KEYS,
    explode_pair_vessels,
    join_vessel_attributes,
)
from closequarters.operators.ranks import get_values_at_ranks
from closequarters.operators.vessels import UNDEFINED_TYPE, get_vessel_types
from closequarters.sources.workspace import stage
from closequarters.study import DEFAULT_STUDY, SILENCE_SECONDS, Study


def encounter_hotspots(
    episodes: DataFrame, points: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the episode count and rate per vessel-hour for each map cell with an episode."""
    is_first_vessel = F.expr("mmsi = mmsi_a")
    cells = (
        explode_pair_vessels(episodes)
        .groupBy(map_cell("collision_lat", "collision_lon"))
        .agg(
            F.count_if(is_first_vessel).alias("episodes"),
            F.count_if(is_first_vessel & is_contact(study)).alias("contacts"),
            F.count_distinct("mmsi").alias("vessels"),
            F.min("distance_nm").alias("min_distance_nm"),
        )
    )
    traffic = points.groupBy(map_cell()).agg(
        F.count_distinct("mmsi", time_bucket("event_time", 60)).alias("vessel_minutes")
    )
    return (
        cells.join(traffic, ["lat_cell", "lon_cell"], "left")
        .withColumn(
            "episodes_per_vessel_hour", F.expr("60 * episodes / vessel_minutes")
        )
        .fillna(0, "vessel_minutes")
    )


def encounters_by_ship_type(
    episodes: DataFrame, points: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count episodes, contacts and vessel pairs per unordered ship type pair, with the exact median distance."""
    type_keys = ["type_one", "type_two"]
    episodes_with_types = stage(
        join_vessel_attributes(
            episodes.select(*PAIR_KEYS, "distance_nm"), get_vessel_types(points)
        )
        .fillna(UNDEFINED_TYPE)
        .selectExpr(
            "least(ship_type_a, ship_type_b) as type_one",
            "greatest(ship_type_a, ship_type_b) as type_two",
            *PAIR_KEYS,
            "distance_nm",
        )
    )
    counts = episodes_with_types.groupBy(type_keys).agg(
        F.count("*").alias("episodes"),
        F.count_if(is_contact(study)).alias("contacts"),
        F.count_distinct(*PAIR_KEYS).alias("vessel_pairs"),
    )
    median_bounds = get_values_at_ranks(
        episodes_with_types,
        type_keys,
        "distance_nm",
        {"low": "(n + 1) div 2", "high": "n div 2 + 1"},
    )
    return counts.join(
        median_bounds.selectExpr(*type_keys, "(low + high) / 2 as median_distance_nm"),
        type_keys,
    )


def vessel_exposure(
    episodes: DataFrame, steps: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the episode count and rate per 100 nm of observed travel for each vessel with a clean point."""
    is_observed = F.col("gap_seconds").between(
        study.min_jump_dt_seconds, SILENCE_SECONDS
    )
    exposure = (
        steps.filter(passes_gate(study))
        .groupBy("mmsi")
        .agg(
            F.sum(F.when(is_observed, F.col("segment_nm"))).alias("sailed_nm"),
            (F.sum(F.when(is_observed, F.col("gap_seconds"))) / 3600).alias(
                "sailed_hours"
            ),
        )
    )
    episode_counts = (
        explode_pair_vessels(episodes)
        .groupBy("mmsi")
        .agg(
            F.count("*").alias("episodes"),
            F.count_if(is_contact(study)).alias("contacts"),
            F.count_distinct(*PAIR_KEYS).alias("partners"),
        )
    )
    return (
        exposure.join(episode_counts, "mmsi", "left")
        .fillna(0)
        .withColumn(
            "episodes_per_100_nm", F.expr("try_divide(100 * episodes, sailed_nm)")
        )
    )
