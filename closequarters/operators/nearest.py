"""Nearest-neighbor join that matches each position to the closest point of another vessel in a time window."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closequarters.functions.geo import distance_key
from closequarters.operators.cleaning import POSITION_KEYS
from closequarters.operators.proximity import MIN_CELL_NM, close_pairs, density
from closequarters.sources.workspace import stage

RADIUS_GROWTH_FACTOR = 4


def find_nearest_vessels(
    points: DataFrame, max_distance_nm: float = 1.0, max_seconds: int = 60
) -> DataFrame:
    """Return each distinct position in the staged points with its nearest neighbor, or nulls if none is in range.

    In dense traffic a position has many neighbors in range, but only the nearest is needed. The search
    starts at a radius based on the density and expands only for positions that are still unmatched.
    """
    positions = points.select(*POSITION_KEYS)
    radius_nm = max_distance_nm
    while (
        radius_nm > MIN_CELL_NM
        and density(positions, radius_nm, max_seconds).is_crowded
    ):
        radius_nm /= RADIUS_GROWTH_FACTOR

    matched_dfs, remaining = [], positions
    while radius_nm < max_distance_nm:
        nearest = stage(
            _find_nearest_within_radius(remaining, positions, radius_nm, max_seconds)
        )
        # A neighbor on the search boundary could tie with one just outside it.
        is_matched = F.isnotnull("distance_nm") & (
            distance_key("distance_nm") < distance_key(radius_nm)
        )
        matched_dfs.append(nearest.filter(is_matched))
        remaining = nearest.filter(~is_matched).select(*POSITION_KEYS)
        radius_nm *= RADIUS_GROWTH_FACTOR
    return reduce(
        DataFrame.unionByName,
        matched_dfs,
        _find_nearest_within_radius(remaining, positions, max_distance_nm, max_seconds),
    )


def _find_nearest_within_radius(
    query_positions: DataFrame, positions: DataFrame, radius_nm: float, max_seconds: int
) -> DataFrame:
    neighbor = F.struct(
        distance_key("distance_nm"),
        "time_delta_seconds",
        F.col("mmsi_b").alias("nearest_mmsi"),
        "distance_nm",
    )
    return (
        close_pairs(positions, radius_nm, max_seconds, seekers=query_positions)
        .select(
            *(F.col(f"{name}_a").alias(name) for name in POSITION_KEYS),
            neighbor.alias("neighbor"),
        )
        .unionByName(query_positions, allowMissingColumns=True)
        .groupBy(*POSITION_KEYS)
        .agg(F.min("neighbor").alias("nearest"))
        .select(
            *POSITION_KEYS,
            "nearest.nearest_mmsi",
            "nearest.distance_nm",
            "nearest.time_delta_seconds",
        )
    )
