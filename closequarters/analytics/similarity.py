"""Match each voyage to another vessel's voyage that covers nearly the same map cells.

Comparing all voyages that share a cell would be quadratic in every lane. Instead:

1. Voyages with identical cell sets are grouped into one *route* and match each other.
2. Routes are sorted by each of several MinHash signatures (an LSH forest; Bawa, Condie and Ganesan, 2005).
   More similar routes tend to share a longer signature prefix.
3. In each sort order, a route's neighbors are the nearest preceding and following routes of other vessels.
   Exact similarity is computed against all of them.

This bounds the number of candidates per route regardless of traffic volume. When the best possible similarity
is at least 0.6, the returned match is nearly always within 0.1 of it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closequarters.analytics.voyages import VOYAGE_KEYS
from closequarters.functions.geo import map_cell
from closequarters.operators.pairs import with_suffix
from closequarters.sources.workspace import stage

NUM_SIGNATURES = 12
HASHES_PER_SIGNATURE = 16
# One preceding and one following neighbor per signature sort order.
MAX_NEIGHBORS = 2 * NUM_SIGNATURES


def find_similar_voyages(voyage_points: DataFrame, min_cells: int = 5) -> DataFrame:
    """Return each voyage covering at least ``min_cells`` cells, with its match and exact Jaccard similarity.

    The match and similarity columns are null if no match is found.
    """
    voyages = stage(
        collect_cell_sets(voyage_points).filter(F.size("cells") >= min_cells)
    )
    routes = stage(group_voyages_into_routes(voyages))
    exact_match_expr = "named_struct('similarity', 1D, 'match', if(voyage.mmsi = route.mmsi, spare, route))"
    return (
        voyages.join(
            routes.join(
                _select_best_matches(find_candidate_route_pairs(routes), routes),
                "route",
                "left",
            ),
            "cells",
        )
        .withColumn(
            "best", F.expr(f"if(route.mmsi = spare.mmsi, best, {exact_match_expr})")
        )
        .selectExpr(
            "voyage.*",
            "best.match.mmsi as match_mmsi",
            "best.match.start_time as match_start_time",
            "best.similarity",
        )
    )


def collect_cell_sets(voyage_points: DataFrame) -> DataFrame:
    """Collect the sorted cell IDs of each ``voyage`` into ``cells``. The study area bounds the array size."""
    visits = voyage_points.select(*VOYAGE_KEYS, *map_cell()).distinct()
    cells = F.sort_array(F.collect_list(F.expr("(lat_cell << 32) + lon_cell")))
    return visits.groupBy(F.struct(*VOYAGE_KEYS).alias("voyage")).agg(
        cells.alias("cells")
    )


def group_voyages_into_routes(voyages: DataFrame) -> DataFrame:
    """Group voyages by cell set, keeping the minimum voyage key as ``route`` and the maximum as ``spare``.

    If multiple vessels sailed a route, ``route`` and ``spare`` belong to different vessels.
    """
    return voyages.groupBy("cells").agg(
        F.min("voyage").alias("route"), F.max("voyage").alias("spare")
    )


def find_candidate_route_pairs(routes: DataFrame) -> DataFrame:
    """Pair each single-vessel route with its neighbors (at most ``MAX_NEIGHBORS``). Each pair shares a cell."""
    minhash_exprs = (
        f"min(xxhash64(signature, {seed}, col))" for seed in range(HASHES_PER_SIGNATURE)
    )
    signatures = (
        routes.selectExpr("*", f"explode(sequence(1, {NUM_SIGNATURES})) as signature")
        .selectExpr(
            "route",
            "if(route.mmsi = spare.mmsi, route.mmsi, null) as owner",
            "signature",
            "explode(cells)",
        )
        .groupBy("route", "owner", "signature")
        .agg(F.array(*map(F.expr, minhash_exprs)).alias("hashes"))
        .withColumn("first_hash", F.col("hashes")[0])
    )
    for side, direction in (("before", F.asc), ("after", F.desc)):
        window = Window.partitionBy("signature", "first_hash").orderBy(
            direction("hashes"), direction("route")
        )
        same_vessel = F.lag("owner").over(window) == F.col("owner")
        adjacent_route = F.lag("route").over(window)
        signatures = signatures.withColumn(
            side, F.when(same_vessel, None).otherwise(adjacent_route)
        )
        signatures = signatures.withColumn(
            side, F.last(side, ignorenulls=True).over(window)
        )
    return (
        signatures.filter("owner is not null")
        .selectExpr(
            "route", "explode(array_compact(array(before, after))) as route_other"
        )
        .distinct()
    )


def _select_best_matches(pairs: DataFrame, routes: DataFrame) -> DataFrame:
    return (
        pairs.join(with_suffix(routes, "other"), "route_other")
        .join(routes, "route")
        .withColumns(
            {
                "match": F.expr(
                    "if(route_other.mmsi = route.mmsi, spare_other, route_other)"
                ),
                "shared": F.expr("size(array_intersect(cells, cells_other))"),
            }
        )
        .withColumn(
            "similarity", F.expr("shared / (size(cells) + size(cells_other) - shared)")
        )
        .groupBy("route")
        .agg(F.max(F.struct("similarity", "match")).alias("best"))
    )
