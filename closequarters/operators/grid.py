"""Grid-based equi-join for finding rows whose bounding boxes overlap in space and time.

Each axis is divided into cells, and each row is replicated to every cell its box intersects. Overlapping
boxes may share several cells, but only one of those is, on every axis, the first cell of either box.
Each replica carries a bitmask of the axes on which it is past its first cell. The two masks are disjoint
only in that one cell, so pairs need no deduplication after the join.

Spatial boxes use 3D Earth-centered Cartesian coordinates. Unlike degrees, these have a uniform scale
and no discontinuity, so the poles and the antimeridian need no special handling.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closequarters.functions.columns import Operand, as_column, reusable
from closequarters.functions.geo import MARGIN_NM, earth_centered_nm
from closequarters.operators.pairs import with_suffix
from closequarters.sources.workspace import stage

ROWS_PER_SHARD = 2_000
CENSUS_SHARE = 0.02


class Extent(NamedTuple):
    """Lower and upper bounds of a row's bounding box on one axis, in cell units."""

    low: Column
    high: Column


@reusable
def place_extents(
    lat: Operand, lon: Operand, radius_nm: Operand, cell_nm: float
) -> tuple[Extent, ...]:
    """Return the bounding box of a circle centered on a location."""
    buffer_nm = F.greatest(as_column(radius_nm), F.lit(0.0)) + MARGIN_NM
    return tuple(
        Extent((coord - buffer_nm) / cell_nm, (coord + buffer_nm) / cell_nm)
        for coord in earth_centered_nm(lat, lon)
    )


def point_extents(lat: Operand, lon: Operand, cell_nm: float) -> tuple[Extent, ...]:
    """Return a zero-size bounding box, which falls in exactly one cell."""
    return tuple(
        Extent(coord / cell_nm, coord / cell_nm)
        for coord in earth_centered_nm(lat, lon)
    )


def time_extent(
    first_second: Column, last_second: Column, bucket_seconds: int
) -> Extent:
    return Extent(first_second / bucket_seconds, last_second / bucket_seconds)


def explode_to_cells(
    df: DataFrame, extents: Sequence[Extent], same: Sequence[str] = ()
) -> DataFrame:
    """Replicate each row to every ``cell`` its bounding box intersects and add the ``guest_bits`` mask.

    The ``same`` columns are part of the cell key, so rows that differ in them get different cells.
    """
    exploded, axes = df, range(len(extents))
    for axis, (low, high) in enumerate(extents):
        cell_indices = F.posexplode(F.sequence(F.floor(low), F.floor(high)))
        exploded = exploded.select(
            "*", cell_indices.alias(f"step_{axis}", f"index_{axis}")
        )
    cell_key = ", ".join([*same, *(f"index_{axis}" for axis in axes)])
    replica_mask = " + ".join(f"if(step_{axis} > 0, {1 << axis}, 0)" for axis in axes)
    return exploded.selectExpr(
        *df.columns, f"xxhash64({cell_key}) as cell", f"{replica_mask} as guest_bits"
    )


def self_join_by_cell(
    df: DataFrame,
    extents: Sequence[Extent],
    owner: str,
    same: Sequence[str] = (),
    seekers: DataFrame | None = None,
    fullest_cell: float = math.inf,
) -> DataFrame:
    """Return each pair of rows that share a cell once, a superset of the pairs with overlapping boxes.

    Columns are suffixed ``_a`` and ``_b``, with the smaller ``owner`` in ``_a``; rows with the same owner are
    never paired. Both sides of the join reuse one shuffle. Stage ``df`` first, since it is scanned twice.

    If ``seekers`` is given, it supplies the ``_a`` side and ``_b`` is a row with any other owner. In that
    case ``seekers`` is scanned twice instead. The first scan is skipped if ``fullest_cell``, the caller's
    estimate of the largest cell's row count, rules out skew.
    """
    sample = (df if seekers is None else seekers).sample(CENSUS_SHARE, seed=0)
    shard_plan = (
        _plan_skew_shards(explode_to_cells(sample, extents, same), owner)
        if fullest_cell > ROWS_PER_SHARD
        else None
    )

    def assign_cells(side: DataFrame) -> DataFrame:
        cell_rows = explode_to_cells(side, extents, same)
        return (
            cell_rows
            if shard_plan is None
            else _shard_skewed_cells(cell_rows, shard_plan, owner)
        )

    right = assign_cells(df)
    left, comparison = (
        (right, "<") if seekers is None else (assign_cells(seekers), "!=")
    )
    join_condition = f"cell_a = cell_b and {owner}_a {comparison} {owner}_b and (guest_bits_a & guest_bits_b) = 0"
    # Size estimates ignore the rows added by explode, so force a sort-merge join to prevent a broadcast.
    pairs = with_suffix(left, "a").join(
        with_suffix(right, "b").hint("merge"), F.expr(join_condition)
    )
    return pairs.drop("cell_a", "cell_b", "guest_bits_a", "guest_bits_b")


def _plan_skew_shards(sample: DataFrame, owner: str) -> DataFrame | None:
    """Return each skewed cell's ``main_owner`` and shard counts for its rows and the rest, or None if no skew.

    Join cost is quadratic in a cell's row count, so a cell becomes a straggler long before adaptive query
    execution detects skew by byte size. The sample only estimates sizes and determines the partitioning.
    Every row is joined regardless.
    """
    samples_per_shard = ROWS_PER_SHARD * CENSUS_SHARE
    if (
        sample.groupBy("cell")
        .count()
        .filter(F.col("count") > samples_per_shard)
        .isEmpty()
    ):
        return None
    return stage(
        sample.groupBy("cell", owner)
        .count()
        .groupBy("cell")
        .agg(
            F.max_by(owner, "count").alias("main_owner"),
            F.max("count").alias("main"),
            F.sum("count").alias("total"),
        )
        .filter(F.col("total") > samples_per_shard)
        .selectExpr(
            "cell",
            "main_owner",
            f"1 + int(main / {samples_per_shard}) as main_shards",
            f"1 + int((total - main) / {samples_per_shard}) as other_shards",
        )
    )


def _shard_skewed_cells(
    cell_rows: DataFrame, shard_plan: DataFrame, owner: str
) -> DataFrame:
    """Salt skewed cells by hashing their rows into shards and giving each shard pair its own join key.

    Two extra bits in ``guest_bits`` prevent duplicate matches within a shard. The main owner's shards are
    never joined to each other, so a single transmitter that dominates a cell adds only linear cost.
    """
    is_main_owner = f"{owner} = main_owner"
    row_hash = f"xxhash64({', '.join(cell_rows.columns)})"
    shard_id = f"if({is_main_owner}, other_shards + pmod({row_hash}, main_shards), pmod({row_hash}, other_shards))"
    partner_shards = (
        f"sequence(0, other_shards + if({is_main_owner}, 0, main_shards) - 1)"
    )
    return (
        cell_rows.join(shard_plan, "cell", "left")
        .fillna({"main_shards": 0, "other_shards": 1})
        .selectExpr(
            "*", f"int({shard_id}) as shard", f"explode({partner_shards}) as partner"
        )
        .withColumns(
            {
                "cell": F.expr(
                    "xxhash64(cell, least(shard, partner), greatest(shard, partner))"
                ),
                "guest_bits": F.expr(
                    "guest_bits * 4 + int(shard < partner) * 2 + int(shard > partner)"
                ),
            }
        )
        .select(cell_rows.columns)
    )
