"""Link the members of each group by a pairwise predicate, without materializing the pairs.

Each task processes *tiles* (sets of members with bounded total weight), skips pairs it has already connected,
and returns one link per member. Most groups fit in one tile. An oversized group is split into slices, and a
few sampled members, the *anchors*, are replicated to every slice. Members linked to the most-linked anchor
are already connected and need no comparison with each other, so a large cluster of near duplicates takes
linear work. Only the remaining members are compared with all others, one pair of slices at a time.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closequarters.llm.batches import Batches, Columns, map_batches, find_run_offsets
from closequarters.settings import get_shuffle_partitions
from closequarters.sources.workspace import stage

ANCHOR_TILE_FRACTION = 1 / 32

# Takes a table of members and returns a vectorized predicate over pairs of row indices.
PairPredicate = Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def find_spanning_links(
    members: DataFrame, pair_predicate: PairPredicate, tile_weight: int
) -> DataFrame:
    """Return ``node`` to ``root`` links that form the same connected components as all matching pairs within groups.

    ``members`` must be staged and have ``group``, ``node``, a positive ``weight``, and any columns the predicate reads.
    """
    group_weights = members.groupBy("group").agg(F.sum("weight").alias("total"))
    oversized_groups = stage(group_weights.filter(F.col("total") > tile_weight))
    if oversized_groups.isEmpty():
        tiled_members = members.withColumns(
            {"tile": F.col("group"), "side": F.lit(0), "anchor": F.lit(False)}
        )
        return _link_within_tiles(tiled_members, pair_predicate, tile_weight).drop(
            "group"
        )

    first_pass_links = stage(
        _link_within_tiles(
            _slice_groups_with_anchors(members, oversized_groups, tile_weight),
            pair_predicate,
            tile_weight,
        )
    )
    resolved_nodes = _find_nodes_linked_to_best_anchor(
        first_pass_links.join(oversized_groups, "group", "left_semi")
    ).withColumn("settled", F.lit(True))
    flagged_members = stage(
        members.join(oversized_groups, "group", "left_semi").join(
            resolved_nodes, ["group", "node"], "left"
        )
    )
    second_pass_links = _link_within_tiles(
        _build_slice_pairs(flagged_members, tile_weight), pair_predicate, tile_weight
    )
    return first_pass_links.union(second_pass_links).drop("group")


def _slice_groups_with_anchors(
    members: DataFrame, oversized_groups: DataFrame, tile_weight: int
) -> DataFrame:
    num_slices = F.coalesce(F.ceil(F.col("total") / tile_weight), F.lit(1))
    sample_hash = F.pmod(F.xxhash64("group", "node"), F.col("total"))
    is_anchor = F.coalesce(
        sample_hash < tile_weight * ANCHOR_TILE_FRACTION, F.lit(False)
    )
    slice_ids = F.when(is_anchor, F.sequence(F.lit(0), num_slices - 1)).otherwise(
        F.array(_hash_to_slice(num_slices))
    )
    return (
        members.join(oversized_groups, "group", "left")
        .withColumn("slice", F.explode(slice_ids))
        .withColumns(
            {
                "tile": F.xxhash64("group", "slice"),
                "side": F.lit(0),
                "anchor": is_anchor,
            }
        )
    )


def _find_nodes_linked_to_best_anchor(links: DataFrame) -> DataFrame:
    link_counts = links.groupBy("group", "root").count()
    top_roots = link_counts.groupBy("group").agg(
        F.max(F.struct("count", "root"))["root"].alias("root")
    )
    return (
        links.join(top_roots, ["group", "root"], "left_semi")
        .select("group", "node")
        .union(top_roots)
        .distinct()
    )


def _build_slice_pairs(flagged_members: DataFrame, tile_weight: int) -> DataFrame:
    """Build a tile for each pair of slices that includes an unresolved slice.

    Unresolved members (null ``settled``) are hashed to their group's first slices, and resolved members to the rest.
    """
    is_unresolved = F.col("settled").isNull()
    slice_counts = flagged_members.groupBy("group").agg(
        F.ceil(F.sum(F.when(is_unresolved, F.col("weight"))) / tile_weight).alias(
            "loose_slices"
        ),
        F.ceil(
            F.sum(F.when(is_unresolved, 0).otherwise(F.col("weight"))) / tile_weight
        ).alias("settled_slices"),
    )
    unresolved_slices = F.col("loose_slices")
    resolved_slices = F.col("settled_slices")
    slice_id = F.when(is_unresolved, _hash_to_slice(unresolved_slices)).otherwise(
        unresolved_slices + _hash_to_slice(resolved_slices)
    )
    slices_to_compare = F.when(
        is_unresolved, unresolved_slices + resolved_slices
    ).otherwise(unresolved_slices)
    return (
        flagged_members.join(stage(slice_counts.filter(unresolved_slices > 0)), "group")
        .withColumn("other", F.explode(F.sequence(F.lit(0), slices_to_compare - 1)))
        .withColumns(
            {
                "tile": F.xxhash64(
                    "group", F.least(slice_id, "other"), F.greatest(slice_id, "other")
                ),
                "side": F.signum(slice_id - F.col("other")).cast("int"),
                "anchor": F.lit(False),
            }
        )
    )


def _hash_to_slice(num_slices: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_slices)


def _link_within_tiles(
    tiled_members: DataFrame, pair_predicate: PairPredicate, tile_weight: int
) -> DataFrame:
    """Link each member to its component's root within a tile, preferring an anchor as the root.

    Members with the same nonzero ``side`` are not compared.
    """

    def link_partition(batches: Batches) -> Iterator[Columns]:
        for table in _batch_whole_tiles(batches, tile_weight):
            nodes = table["node"].to_numpy()
            roots = nodes[
                _find_component_roots(
                    table["tile"].to_numpy(),
                    table["side"].to_numpy(),
                    pair_predicate(table),
                )
            ]
            is_linked = roots != nodes
            yield table["group"].to_numpy()[is_linked], nodes[is_linked], roots[
                is_linked
            ]

    partitioned_members = tiled_members.repartition(
        get_shuffle_partitions(tiled_members.sparkSession), "tile"
    )
    sorted_members = partitioned_members.sortWithinPartitions(
        "tile", F.desc("anchor"), "node"
    )
    return map_batches(
        sorted_members, link_partition, "group bigint, node bigint, root bigint"
    )


def _batch_whole_tiles(batches: Batches, tile_weight: int) -> Iterator[pa.Table]:
    """Rebatch rows into tables with a total weight of about ``tile_weight``, without splitting a tile."""
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        tile_starts = find_run_offsets(table["tile"].to_numpy())[:-1]
        split_offsets = tile_starts[
            find_run_offsets(
                np.cumsum(table["weight"].to_numpy())[tile_starts] // tile_weight
            )[:-1]
        ].tolist()
        yield from (table[start:stop] for start, stop in pairwise(split_offsets))
        pending_batches = table[split_offsets[-1] :].to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _find_component_roots(
    tiles: np.ndarray,
    sides: np.ndarray,
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return the lowest row index in each row's connected component. Iteration ``n`` compares rows ``n`` apart."""
    tile_offsets = find_run_offsets(tiles)
    tile_ends = np.repeat(tile_offsets[1:], np.diff(tile_offsets))
    roots = np.arange(len(tiles))
    indices, step = roots.copy(), 1
    while len(indices := indices[indices + step < tile_ends[indices]]):
        should_compare = (sides[indices] * sides[indices + step] <= 0) & (
            roots[indices] != roots[indices + step]
        )
        if len(left := indices[should_compare]):
            left = left[predicate(left, left + step)]
            roots = _union_roots(roots, left, left + step)
        step += 1
    return roots


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
