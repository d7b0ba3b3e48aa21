"""Vessel identity analysis: MMSIs shared by multiple transmitters, and name history per MMSI."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closequarters.functions.clock import seconds_between, utc_day
from closequarters.functions.geo import haversine_nm, speed_knots
from closequarters.operators.cleaning import FIX_COLUMNS
from closequarters.operators.copies import deduplicate_with_counts
from closequarters.operators.sequences import (
    with_row_number,
    aggregate_state_runs,
    with_adjacent_rows,
)
from closequarters.sources.workspace import stage
from closequarters.study import DEFAULT_STUDY, Study

MIN_JUMP_NM = 1.0


def find_identity_conflicts(
    valid_reports: DataFrame, study: Study = DEFAULT_STUDY, min_jumps: int = 10
) -> DataFrame:
    """Find days on which an MMSI has at least ``min_jumps`` position jumps too fast for a single vessel."""
    deduplicated = deduplicate_with_counts(
        valid_reports.select("mmsi", *FIX_COLUMNS, "name")
    ).withColumn("event_day", utc_day("event_time"))
    steps = with_adjacent_rows(
        deduplicated, ["mmsi", "event_day"], [*FIX_COLUMNS, "name"], FIX_COLUMNS
    ).withColumns(
        {
            "gap": seconds_between("previous.event_time", "event_time"),
            "step_nm": haversine_nm("lat", "lon", "previous.lat", "previous.lon"),
        }
    )
    is_impossible_speed = (F.col("gap") == 0) | (
        speed_knots("step_nm", "gap") > study.max_jump_speed_knots
    )
    jump_nm = F.when(
        (F.col("step_nm") > MIN_JUMP_NM) & is_impossible_speed, F.col("step_nm")
    )
    return (
        steps.groupBy("mmsi", "event_day")
        .agg(
            F.sum("copies").alias("reports"),
            F.count(jump_nm).alias("leaps"),
            F.max(jump_nm).alias("longest_leap_nm"),
            F.expr("count(distinct nullif(name, '')) as distinct_names"),
        )
        .filter(F.col("leaps") >= min_jumps)
    )


def name_history(valid_reports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history per MMSI, each version valid from its first report until the next version."""
    names = (
        valid_reports.filter("name != ''")
        .groupBy("mmsi", "event_time")
        .agg(F.min("name").alias("name"))
    )
    name_runs = stage(
        aggregate_state_runs(names, ["mmsi"], "name", {"seconds_seen": (F.sum, 1)})
    )
    versions = with_row_number(name_runs, ["mmsi"], ["start_time"], "version_no")
    return with_adjacent_rows(
        versions, ["mmsi"], ["start_time"], ["start_time"]
    ).selectExpr(
        "mmsi",
        "version_no",
        "name",
        "start_time as valid_from",
        "following.start_time as valid_to",
        "seconds_seen",
    )
