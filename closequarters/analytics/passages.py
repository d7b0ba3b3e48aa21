"""Harbor-to-harbor passages and traffic statistics per route."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closequarters.analytics.encounters import EPISODE_KEYS
from closequarters.analytics.voyages import stops
from closequarters.functions.clock import seconds_between
from closequarters.operators.candidates import is_contact
from closequarters.operators.intervals import join_containing_intervals
from closequarters.operators.pairs import explode_pair_vessels
from closequarters.operators.ranks import get_values_at_ranks
from closequarters.operators.sequences import sessionize, with_adjacent_rows
from closequarters.sources.workspace import stage
from closequarters.study import DEFAULT_STUDY, SILENCE_SECONDS, Study

ROUTE_KEYS = ["from_harbor_id", "to_harbor_id"]


def harbor_passages(
    valid_reports: DataFrame, harbors: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each vessel's passages between consecutive harbor stops, where the two harbors differ.

    A passage is ``tracked`` if there is no reporting gap between ``departure`` and ``arrival``.
    """
    harbor_stops = stage(
        stops(valid_reports, harbors, study).filter("harbor_id is not null")
    )
    passages = stage(
        with_adjacent_rows(
            harbor_stops, ["mmsi"], ["start_time"], ["harbor_id", "end_time"]
        )
        .filter("previous.harbor_id != harbor_id")
        .select(
            "mmsi", "previous.harbor_id", "harbor_id", "previous.end_time", "start_time"
        )
        .toDF("mmsi", *ROUTE_KEYS, "departure", "arrival")
    )
    sessions = sessionize(valid_reports, ["mmsi"], SILENCE_SECONDS, {})
    # A departure is a report timestamp, so it falls in exactly one session.
    departure_sessions = join_containing_intervals(
        passages,
        "departure",
        sessions,
        F.col("start_time"),
        F.col("end_time"),
        ["mmsi"],
    )
    return departure_sessions.selectExpr(
        *passages.columns, "arrival <= end_time as tracked"
    )


def route_traffic(
    passages: DataFrame, episodes: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count passages per route, with the median duration and episode counts of the tracked passages.

    Expects ``passages`` to be staged.
    """
    totals = passages.groupBy(ROUTE_KEYS).agg(
        F.count("*").alias("passages"),
        F.count_distinct("mmsi").alias("vessels"),
        F.count_if("tracked").alias("tracked_passages"),
    )
    tracked = passages.filter("tracked").withColumn(
        "seconds", seconds_between("departure", "arrival")
    )
    median_bounds = get_values_at_ranks(
        tracked, ROUTE_KEYS, "seconds", {"low": "(n + 1) div 2", "high": "n div 2 + 1"}
    )
    vessel_episodes = explode_pair_vessels(
        episodes.select(
            *EPISODE_KEYS, "collision_time", is_contact(study).alias("is_contact")
        )
    )
    episode_counts = (
        join_containing_intervals(
            vessel_episodes,
            "collision_time",
            tracked,
            F.col("departure"),
            F.col("arrival"),
            ["mmsi"],
        )
        .select(*ROUTE_KEYS, *EPISODE_KEYS, "is_contact")
        .distinct()
        .groupBy(ROUTE_KEYS)
        .agg(F.count("*").alias("episodes"), F.count_if("is_contact").alias("contacts"))
    )
    return (
        totals.join(
            median_bounds.selectExpr(*ROUTE_KEYS, "(low + high) / 2 as median_seconds"),
            ROUTE_KEYS,
            "left",
        )
        .join(episode_counts, ROUTE_KEYS, "left")
        .fillna(0, ["episodes", "contacts"])
    )
