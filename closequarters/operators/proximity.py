"""Spatiotemporal proximity join: find pairs of points from different vessels that are close in space and time.

A plain non-equi join would compare all pairs of points. Instead, each point gets a bounding box large
enough that the boxes of any matching pair overlap, and only points that share a grid cell are compared.
Box sizes are derived from the requested limits, so no pair is missed however large the limits are.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closequarters.functions.clock import (
    MAX_DURATION_SECONDS,
    seconds_between,
    time_bucket,
)
from closequarters.functions.columns import evaluate_once
from closequarters.functions.geo import (
    HALF_CIRCUMFERENCE_NM,
    MARGIN_DEGREES,
    NM_PER_DEGREE,
    earth_centered_nm,
    haversine_nm,
)
from closequarters.operators.grid import self_join_by_cell, place_extents, time_extent

# With cells sized at these multiples of the limits, a point falls in two cells on average. Smaller
# cells mean more rows to shuffle, and larger ones more pairs to compare.
CELL_SIZE_FACTOR = 6
BUCKET_SIZE_FACTOR = 4
MIN_CELL_NM = 0.01

# Up to this many points in the average point's cell, the comparisons cost less than the shuffle.
CROWDED_CELL_POINTS = 100
SAMPLE_FRACTION = 0.05
# Points replicated from neighboring cells rarely grow a cell's row count by more than this factor.
REPLICATION_ALLOWANCE = 4


def close_pairs(
    points: DataFrame,
    max_distance_nm: float,
    max_seconds: int,
    time: str = "event_time",
    cell_degrees: float | None = None,
    bucket_seconds: int | None = None,
    seekers: DataFrame | None = None,
    fullest_cell: float = math.inf,
) -> DataFrame:
    """Return each pair of points within the distance and time limits once, with ``mmsi_a < mmsi_b``.

    ``points`` must have ``mmsi``, ``lat``, ``lon`` and a whole-second ``time`` column. The result has the
    input columns suffixed with ``_a`` and ``_b``, plus ``time_delta_seconds`` and ``distance_nm``. The input
    is scanned twice, so stage it first. Cell and bucket sizes only affect performance, and are raised to
    at least the limits.

    If ``seekers`` is given, each of its rows (``_a``) is paired with the points of any other vessel.
    Passing ``fullest_cell`` from a ``density`` estimate at the same limits can avoid the first scan.
    """
    max_distance_nm, max_seconds = _clamp_limits(max_distance_nm, max_seconds)
    cell_nm = (
        cell_degrees * NM_PER_DEGREE
        if cell_degrees
        else CELL_SIZE_FACTOR * max_distance_nm
    )
    bucket_seconds = bucket_seconds or BUCKET_SIZE_FACTOR * max_seconds
    epoch_seconds = F.unix_seconds(time)
    bounding_box = [
        *place_extents(
            "lat",
            "lon",
            max_distance_nm / 2,
            max(cell_nm, max_distance_nm, MIN_CELL_NM),
        ),
        time_extent(
            epoch_seconds,
            epoch_seconds + max(max_seconds, 0),
            max(bucket_seconds, max_seconds, 1),
        ),
    ]
    time_delta = F.abs(seconds_between(f"{time}_a", f"{time}_b"))
    distance = haversine_nm("lat_a", "lon_a", "lat_b", "lon_b")
    within_lat_band = (
        F.expr("abs(lat_a - lat_b)") <= max_distance_nm / NM_PER_DEGREE + MARGIN_DEGREES
    )
    return (
        self_join_by_cell(
            points,
            bounding_box,
            owner="mmsi",
            seekers=seekers,
            fullest_cell=fullest_cell,
        )
        .filter((time_delta <= max_seconds) & within_lat_band)
        .select(
            "*",
            time_delta.alias("time_delta_seconds"),
            evaluate_once(distance_nm=distance),
        )
        .filter(F.col("distance_nm") <= max_distance_nm)
    )


class DensityEstimate(NamedTuple):
    """Sample-based density statistics. They affect a search's execution strategy, never its results."""

    # True if pairwise comparisons would dominate the runtime. Cost then grows quadratically with the radius,
    # so a search for only the closest pairs should first determine the smallest sufficient radius.
    is_crowded: bool
    fullest_cell: float


def density(
    points: DataFrame, max_distance_nm: float, max_seconds: int
) -> DensityEstimate:
    """Estimate the grid cell occupancy of staged points for a search at the given limits."""
    max_distance_nm, max_seconds = _clamp_limits(max_distance_nm, max_seconds)
    cell_nm = max(CELL_SIZE_FACTOR * max_distance_nm, MIN_CELL_NM)
    cell_keys = (F.floor(axis / cell_nm) for axis in earth_centered_nm("lat", "lon"))
    bucket = time_bucket("event_time", max(BUCKET_SIZE_FACTOR * max_seconds, 1))
    cell_counts_df = (
        points.sample(SAMPLE_FRACTION, seed=0).groupBy(*cell_keys, bucket).count()
    )
    avg_neighbors, max_count = cell_counts_df.selectExpr(
        "sum(pow(count, 2)) / sum(count) - 1", "max(count)"
    ).first()
    return DensityEstimate(
        (avg_neighbors or 0) / SAMPLE_FRACTION > CROWDED_CELL_POINTS,
        (max_count or 0) / SAMPLE_FRACTION * REPLICATION_ALLOWANCE,
    )


def _clamp_limits(max_distance_nm: float, max_seconds: int) -> tuple[float, int]:
    """Clamp the limits to prevent arithmetic overflow without changing which pairs match."""
    return min(max_distance_nm, 2 * HALF_CIRCUMFERENCE_NM), min(
        max_seconds, MAX_DURATION_SECONDS
    )
