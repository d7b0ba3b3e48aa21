"""Douglas-Peucker line simplification (Douglas and Peucker, 1973) for voyages of any length."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closequarters.functions.geo import chart_position, distance_key
from closequarters.operators.scans import scan_groups
from closequarters.sources.workspace import stage
from closequarters.study import DEFAULT_STUDY, Study

TOLERANCE_NM = 0.05
POINTS_PER_TASK = 200_000

# A section is the part of a voyage between two retained points, identified by its start in epoch seconds.
_SECTION_KEYS = ["mmsi", "voyage", "section"]


def simplify_voyages(
    voyage_points_df: DataFrame,
    study: Study = DEFAULT_STUDY,
    tolerance_nm: float = TOLERANCE_NM,
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Return the points that preserve each voyage's shape within ``tolerance_nm`` in the study's projection.

    The algorithm recursively splits a line at its farthest point, so the two halves are independent.
    Sections with more than ``points_per_task`` points are split using distributed aggregations, and
    smaller sections are simplified within a single task.
    """
    east, north = chart_position("lat", "lon", study.center_lat, study.center_lon)
    points_df = voyage_points_df.select(
        "mmsi",
        F.unix_seconds("start_time").alias("voyage"),
        F.unix_seconds("start_time").alias("section"),
        F.unix_seconds("event_time").alias("second"),
        "lat",
        "lon",
        east.alias("east"),
        north.alias("north"),
    )
    small_section_dfs = []
    while True:
        points_df = stage(points_df)
        large_sections_df = _find_large_sections(points_df, max(points_per_task, 2))
        if large_sections_df.isEmpty():
            break
        large_sections_df = stage(large_sections_df)
        small_section_dfs.append(
            points_df.join(large_sections_df, _SECTION_KEYS, "left_anti")
        )
        points_df = _split_at_farthest_point(
            points_df.join(large_sections_df, _SECTION_KEYS), tolerance_nm
        ).select(points_df.columns)
    simplified_df = scan_groups(
        reduce(DataFrame.unionByName, small_section_dfs, points_df),
        _SECTION_KEYS,
        ["second", "lat", "lon", "east", "north"],
        partial(_simplify_section, tolerance_nm),
        "second bigint, lat double, lon double",
    )
    # Adjacent sections share a boundary point. Deduplicate it by keeping the earlier section's copy.
    return simplified_df.filter("second > section or section = voyage").selectExpr(
        "mmsi",
        "timestamp_seconds(second) as event_time",
        "timestamp_seconds(voyage) as start_time",
        "lat",
        "lon",
    )


def _find_large_sections(points_df: DataFrame, max_points: int) -> DataFrame:
    point = F.struct("second", "east", "north")
    return (
        points_df.groupBy(_SECTION_KEYS)
        .agg(
            F.min(point).alias("head"),
            F.max(point).alias("tail"),
            F.count("*").alias("points"),
        )
        .filter(F.col("points") > max_points)
    )


def _split_at_farthest_point(points_df: DataFrame, tolerance_nm: float) -> DataFrame:
    """Split each section at its farthest point, or keep only its endpoints if that point is within tolerance."""
    east = F.expr("east - head.east")
    north = F.expr("north - head.north")
    chord_east = F.expr("tail.east - head.east")
    chord_north = F.expr("tail.north - head.north")
    chord_fraction = F.try_divide(
        east * chord_east + north * chord_north, chord_east**2 + chord_north**2
    )
    chord_fraction = F.least(F.greatest(chord_fraction, F.lit(0.0)), F.lit(1.0))
    distance = F.hypot(
        east - chord_fraction * chord_east, north - chord_fraction * chord_north
    )
    sort_key = F.struct(
        -distance_key(distance), "second", distance.alias("distance_nm")
    )
    farthest_df = points_df.groupBy(_SECTION_KEYS).agg(
        F.min(sort_key).alias("farthest")
    )
    should_split = F.col("farthest.distance_nm") > tolerance_nm
    in_first_half = F.when(should_split, F.expr("second <= farthest.second")).otherwise(
        F.expr("second in (head.second, tail.second)")
    )
    in_second_half = should_split & F.expr("second >= farthest.second")
    section_ids = F.array(
        F.when(in_first_half, F.col("section")),
        F.when(in_second_half, F.col("farthest.second")),
    )
    return points_df.join(farthest_df, _SECTION_KEYS).withColumn(
        "section", F.explode(F.array_compact(section_ids))
    )


def _simplify_section(tolerance_nm: float, section: Iterator[tuple]) -> Iterator[tuple]:
    points = list(section)
    coords = np.array([complex(*point[3:]) for point in points])
    kept_indices = {0, len(points) - 1}
    pending_ranges = [(0, len(points) - 1)]
    while pending_ranges:
        start, end = pending_ranges.pop()
        if end - start < 2:
            continue
        offsets = coords[start + 1 : end] - coords[start]
        chord = coords[end] - coords[start]
        chord_fractions = (offsets / chord).real.clip(0, 1) if chord else 0
        distances = np.abs(offsets - chord_fractions * chord)
        farthest_index = int(np.floor(distances * 1e9 + 0.5).argmax())
        if distances[farthest_index] > tolerance_nm:
            split_index = start + 1 + farthest_index
            kept_indices.add(split_index)
            pending_ranges += [(start, split_index), (split_index, end)]
    return (points[index][:3] for index in sorted(kept_indices))
