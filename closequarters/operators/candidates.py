"""Find and rank candidates: pairs of nearby cleaned points from two different vessels."""

import math
from dataclasses import replace
from itertools import takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closequarters.functions.clock import MAX_DURATION_SECONDS, time_bucket
from closequarters.functions.geo import MARGIN_NM, METERS_PER_NM, distance_key
from closequarters.operators.cleaning import select_fixes
from closequarters.operators.copies import expand_duplicates, get_max_copies
from closequarters.operators.proximity import close_pairs, density
from closequarters.sources.workspace import stage
from closequarters.study import DEFAULT_STUDY, Study

# Output schema for candidates.
CANDIDATE_TYPES = {
    "mmsi_a": "bigint",
    "mmsi_b": "bigint",
    "name_a": "string",
    "name_b": "string",
    "time_a": "timestamp",
    "time_b": "timestamp",
    "collision_time": "timestamp",
    "lat_a": "double",
    "lon_a": "double",
    "lat_b": "double",
    "lon_b": "double",
    "collision_lat": "double",
    "collision_lon": "double",
    "sog_a": "double",
    "sog_b": "double",
    "cog_a": "double",
    "cog_b": "double",
    "length_m_a": "double",
    "length_m_b": "double",
    "time_delta_seconds": "bigint",
    "distance_nm": "double",
}
CANDIDATE_COLUMNS = tuple(CANDIDATE_TYPES)
CANDIDATE_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in CANDIDATE_TYPES.items()
)
# Points need the track columns up to and including this one to populate the candidate schema.
LAST_CANDIDATE_TRACK_COLUMN = "length_m"

_TIE_BREAK_COLUMNS = (
    "time_delta_seconds",
    "mmsi_a",
    "mmsi_b",
    "time_a",
    "time_b",
    "lat_a",
    "lon_a",
    "lat_b",
    "lon_b",
    "name_a",
    "name_b",
    "sog_a",
    "sog_b",
    "cog_a",
    "cog_b",
    "length_m_a",
    "length_m_b",
)
PILOT_FRACTION = 0.1
MIN_PERIOD_SECONDS = 60


def find_candidates(
    points: DataFrame, study: Study = DEFAULT_STUDY, max_cell_rows: float = math.inf
) -> DataFrame:
    """Return all pairs of counted points with ``mmsi_a < mmsi_b`` within the study's limits, as counted rows.

    Positions are compared as reported, up to ``max_time_delta_seconds`` apart, without interpolation.
    Stage ``points`` first, since it is scanned more than once.
    """
    pairs = close_pairs(
        points,
        study.max_candidate_distance_nm,
        study.max_time_delta_seconds,
        cell_degrees=study.grid_degrees,
        bucket_seconds=study.time_bucket_seconds,
        fullest_cell=(
            math.inf
            if study.grid_degrees or study.time_bucket_seconds
            else max_cell_rows
        ),
    )
    return with_midpoint(
        pairs.withColumnsRenamed({"event_time_a": "time_a", "event_time_b": "time_b"})
        .withColumn("copies", F.expr("copies_a * copies_b"))
        .drop("copies_a", "copies_b")
    )


def expand_candidates(candidates: DataFrame, points: DataFrame) -> DataFrame:
    """Expand counted candidates to one row per copy, using their staged source points to bound the counts."""
    return expand_duplicates(candidates, get_max_copies(points) ** 2)


def with_midpoint(pairs: DataFrame) -> DataFrame:
    """Add each pair's midpoint time (floored to the second) and midpoint coordinates."""
    return pairs.selectExpr(
        "*",
        "timestamp_seconds(floor((unix_seconds(time_a) + unix_seconds(time_b)) / 2)) as collision_time",
        "(lat_a + lat_b) / 2 as collision_lat",
        "(lon_a + lon_b) / 2 as collision_lon",
    )


def is_contact(study: Study = DEFAULT_STUDY) -> Column:
    """Check whether ``distance_nm`` is small enough to suggest hull contact."""
    return F.col("distance_nm") <= study.physical_collision_distance_nm


def with_contact_columns(
    candidates: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Add ``distance_meters`` and ``likely_physical_collision``."""
    return candidates.withColumns(
        {
            "distance_meters": F.col("distance_nm") * METERS_PER_NM,
            "likely_physical_collision": is_contact(study),
        }
    )


def closeness_sort_keys(candidates: DataFrame) -> list[Column | str]:
    """Return the sort keys: distance, time delta, then other tie-breakers up to the first missing column."""
    columns = set(candidates.columns)
    return [
        distance_key("distance_nm"),
        *takewhile(columns.__contains__, _TIE_BREAK_COLUMNS),
    ]


def as_closeness_struct(candidates: DataFrame) -> Column:
    """Pack each candidate into a struct that sorts closest first; see ``unpack_closest``."""
    key, *tie_breakers = closeness_sort_keys(candidates)
    return F.struct(key.alias("distance_key"), *tie_breakers, "distance_nm")


def unpack_closest(groups: DataFrame) -> DataFrame:
    """Flatten ``closest``, each group's minimum closeness struct, into candidate columns."""
    group_columns = [name for name in groups.columns if name != "closest"]
    struct_fields = groups.schema["closest"].dataType.names[1:]
    return with_midpoint(
        groups.select(
            *group_columns,
            *(f"closest.{name}" for name in struct_fields if name not in group_columns),
        )
    )


def rank_closest(candidates: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` closest counted candidates, giving each copy its own ``encounter_rank``."""
    sort_keys = closeness_sort_keys(candidates)
    cumulative_window = Window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranks_expr = (
        f"sequence(int(ranks_taken + 1), int(least(ranks_taken + copies, {top_n})))"
    )
    return (
        candidates.orderBy(*sort_keys)
        .limit(top_n)
        .withColumn(
            "ranks_taken", F.sum("copies").over(cumulative_window) - F.col("copies")
        )
        .filter(F.col("ranks_taken") < top_n)
        .selectExpr(f"explode({ranks_expr}) as encounter_rank", "*")
        .drop("copies", "ranks_taken")
    )


def top_candidates(points: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Rank and stage the ``study.list_length`` closest candidates among staged points.

    For dense traffic, a sample is searched first. If it yields a full top N, the distance of its last entry
    is an upper bound for the true top N and becomes the search radius for the full dataset.
    """
    is_dense, max_cell_rows = density(
        points, study.max_candidate_distance_nm, study.max_time_delta_seconds
    )
    if is_dense:
        sample_candidates = top_candidates(
            stage(points.sample(PILOT_FRACTION, seed=1)), study
        )
        cutoff_row = sample_candidates.filter(
            F.col("encounter_rank") == study.list_length
        ).first()
        if cutoff_row is not None:
            radius_nm = min(
                cutoff_row.distance_nm + MARGIN_NM, study.max_candidate_distance_nm
            )
            study = replace(study, max_candidate_distance_nm=radius_nm)
    return stage(
        rank_closest(find_candidates(points, study, max_cell_rows), study.list_length)
    )


def count_candidates_by_period(
    points: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the candidate count and minimum distance per ``period``, the time bucket of the earlier report."""
    return (
        find_candidates(select_fixes(points), study)
        .groupBy(_period_bucket(F.least("time_a", "time_b"), study).alias("period"))
        .agg(
            F.sum("copies").alias("candidates"),
            F.min("distance_nm").alias("distance_nm"),
        )
    )


def prune_points_for_top_candidates(
    points: DataFrame, period_stats: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Prune points that cannot affect ``top_candidates``, using their staged per-period statistics.

    Each period has a candidate at its minimum distance, so the N closest periods are enough to fill a
    top N. A period whose minimum distance exceeds all of theirs cannot contribute to it.
    """
    closest_periods = period_stats.orderBy("distance_nm").limit(study.list_length)
    radius_nm = (
        closest_periods.agg(F.max("distance_nm")).first()[0] or 0.0
    ) + MARGIN_NM
    periods = period_stats.filter(F.col("distance_nm") <= radius_nm).selectExpr(
        "explode(array(period, period + 1)) as period"
    )
    return points.join(
        stage(periods),
        _period_bucket("event_time", study) == F.col("period"),
        "left_semi",
    )


def _period_bucket(time_col: Column | str, study: Study) -> Column:
    """Return a time bucket wide enough that a candidate's reports fall in the same or adjacent buckets."""
    return time_bucket(
        time_col,
        min(
            max(study.max_time_delta_seconds, MIN_PERIOD_SECONDS), MAX_DURATION_SECONDS
        ),
    )
