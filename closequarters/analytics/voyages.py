"""Sessionize each vessel's reports into voyages, stops and visits to the study area."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closequarters.functions.clock import seconds_between
from closequarters.functions.geo import haversine_nm
from closequarters.operators.cleaning import FIX_COLUMNS
from closequarters.operators.filters import in_area
from closequarters.operators.harbors import with_harbor
from closequarters.operators.sequences import (
    sessionize,
    aggregate_state_runs,
    with_adjacent_rows,
    with_session_start,
)
from closequarters.operators.tracks import deduplicate_per_second, with_adjacent_fixes
from closequarters.study import DEFAULT_STUDY, SILENCE_SECONDS, Study

VOYAGE_KEYS = ("mmsi", "start_time")


def voyages(points: DataFrame, max_gap_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Split clean points at reporting gaps and return one row per voyage with its endpoints, length and mean speed."""
    is_same_voyage = (
        seconds_between("previous.event_time", "event_time") <= max_gap_seconds
    )
    leg_nm = F.when(
        is_same_voyage, haversine_nm("previous.lat", "previous.lon", "lat", "lon")
    ).otherwise(0.0)
    measures = {
        "first": (F.min, F.struct(*FIX_COLUMNS)),
        "last": (F.max, F.struct(*FIX_COLUMNS)),
        "points": (F.sum, 1),
        "length_nm": (F.sum, leg_nm),
        "sog_total": (F.sum, "sog"),
    }
    return sessionize(
        with_adjacent_fixes(points), ["mmsi"], max_gap_seconds, measures
    ).selectExpr(
        *VOYAGE_KEYS,
        "end_time",
        "first.lat as start_lat",
        "first.lon as start_lon",
        "last.lat as end_lat",
        "last.lon as end_lon",
        "points",
        "length_nm",
        "sog_total / points as mean_sog",
    )


def voyage_points(
    points: DataFrame, max_gap_seconds: int = SILENCE_SECONDS
) -> DataFrame:
    """Deduplicate clean points per vessel and second, and add the ``start_time`` of each point's voyage."""
    return with_session_start(deduplicate_per_second(points), ["mmsi"], max_gap_seconds)


def stops(
    valid_reports: DataFrame,
    harbors: DataFrame,
    study: Study = DEFAULT_STUDY,
    min_duration_seconds: int = 600,
) -> DataFrame:
    """Return the periods in which a vessel kept reporting while stationary, each with its harbor, if any."""
    reports = (
        deduplicate_per_second(valid_reports.select("mmsi", *FIX_COLUMNS, "sog"))
        .filter(F.col("sog").between(0, study.max_sog_knots))
        .withColumn("still", F.col("sog") < study.min_sog_knots)
    )
    measures = {"reports": (F.sum, 1), "first": (F.min, F.struct(*FIX_COLUMNS))}
    runs = aggregate_state_runs(reports, ["mmsi"], "still", measures, SILENCE_SECONDS)
    stop_runs = runs.filter(
        F.col("still")
        & (seconds_between("start_time", "end_time") >= min_duration_seconds)
    )
    return with_harbor(
        stop_runs.select(
            "mmsi", "start_time", "end_time", "reports", "first.lat", "first.lon"
        ),
        harbors,
    )


def area_visits(valid_reports: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Return the periods a vessel spent inside the study area, and whether its entry and exit were observed."""
    reports = deduplicate_per_second(
        valid_reports.select("mmsi", *FIX_COLUMNS)
    ).withColumn("inside", in_area(study))
    runs = aggregate_state_runs(
        reports, ["mmsi"], "inside", {"reports": (F.sum, 1)}, SILENCE_SECONDS
    )
    # Consecutive runs with no reporting gap between them are on opposite sides of the boundary.
    entry_observed = (
        seconds_between("previous.end_time", "start_time") <= SILENCE_SECONDS
    )
    exit_observed = (
        seconds_between("end_time", "following.start_time") <= SILENCE_SECONDS
    )
    return (
        with_adjacent_rows(runs, ["mmsi"], ["start_time"], ["start_time", "end_time"])
        .filter("inside")
        .select(
            "mmsi",
            F.col("start_time").alias("first_inside"),
            F.col("end_time").alias("last_inside"),
            "reports",
            F.coalesce(entry_observed, F.lit(False)).alias("seen_entering"),
            F.coalesce(exit_observed, F.lit(False)).alias("seen_leaving"),
        )
    )
