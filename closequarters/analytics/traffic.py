"""Traffic density and per-minute congestion on the map grid, from clean points weighted by ``copies``."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closequarters.functions.clock import time_bucket
from closequarters.functions.geo import MAP_CELL_DEGREES, is_valid_course, map_cell
from closequarters.operators.pairs import with_suffix
from closequarters.sources.workspace import stage

MAP_KEYS = ("time_bucket", "lat_cell", "lon_cell")
BLOCK_KEYS = ("time_block", "lat_block", "lon_block")
QUADRANTS = ("ne", "se", "sw", "nw")
KEYS_PER_BLOCK = 6
# Each occupied key contributes to at most 27 sums, which its task holds in memory.
OCCUPIED_KEYS_PER_TASK = 40_000


def with_map_keys(
    points: DataFrame, bucket_seconds: int = 60, cell_degrees: float = MAP_CELL_DEGREES
) -> DataFrame:
    """Add each point's ``time_bucket``, ``lat_cell`` and ``lon_cell``."""
    bucket = time_bucket("event_time", bucket_seconds).alias("time_bucket")
    return points.select("*", bucket, *map_cell(degrees=cell_degrees))


def explode_neighbor_blocks(df: DataFrame) -> DataFrame:
    """Replicate each row to every block of map keys that its 3 x 3 x 3 neighborhood overlaps.

    Blocks are identified by ``BLOCK_KEYS``. This yields two or three rows per input row on average, compared
    with 27 when exploding by neighboring key.
    """
    for key, block in zip(MAP_KEYS, BLOCK_KEYS):
        first, last = (
            F.floor((F.col(key) + offset) / KEYS_PER_BLOCK) for offset in (-1, 1)
        )
        df = df.withColumn(block, F.explode(F.sequence(first, last)))
    return df


def count_neighborhood_points(points: DataFrame) -> DataFrame:
    """Count the points in the neighborhood of every map key that is occupied or adjacent to an occupied key.

    Occupied keys are shuffled to the few blocks they affect, then exploded to neighboring keys within each block.
    """
    occupied_keys = stage(
        with_map_keys(points).groupBy(*MAP_KEYS).agg(F.sum("copies").alias("points"))
    )
    exploded = explode_neighbor_blocks(occupied_keys).repartition(
        _estimate_block_partitions(occupied_keys), *BLOCK_KEYS
    )
    for key, block in zip(MAP_KEYS, BLOCK_KEYS):
        first = F.greatest(F.col(key) - 1, F.col(block) * KEYS_PER_BLOCK)
        last = F.least(F.col(key) + 1, (F.col(block) + 1) * KEYS_PER_BLOCK - 1)
        exploded = exploded.withColumn(key, F.explode(F.sequence(first, last)))
    return (
        exploded.groupBy(*BLOCK_KEYS, *MAP_KEYS)
        .agg(F.sum("points").alias("nearby_points"))
        .drop(*BLOCK_KEYS)
    )


def neighborhood_congestion(points: DataFrame) -> DataFrame:
    """Count points and vessels per occupied minute and map cell, with and without its 26 neighboring keys."""
    keyed_points = with_map_keys(points)
    vessel_point_counts = keyed_points.groupBy(*MAP_KEYS, "mmsi").agg(
        F.sum("copies").alias("copies")
    )
    block_cols = {
        block: F.floor(F.col(key) / KEYS_PER_BLOCK)
        for key, block in zip(MAP_KEYS, BLOCK_KEYS)
    }
    occupied_keys = keyed_points.select(*MAP_KEYS).distinct().withColumns(block_cols)
    neighbors = with_suffix(explode_neighbor_blocks(vessel_point_counts), "b")
    same_block = " and ".join(f"{key} = {key}_b" for key in BLOCK_KEYS)
    in_neighborhood = " and ".join(f"abs({key} - {key}_b) <= 1" for key in MAP_KEYS)
    same_key = " and ".join(f"{key} = {key}_b" for key in MAP_KEYS)
    return (
        occupied_keys.join(neighbors, F.expr(f"{same_block} and {in_neighborhood}"))
        .groupBy(*MAP_KEYS, "mmsi_b")
        .agg(
            F.expr(f"sum(if({same_key}, copies_b, 0)) as inside"),
            F.expr("sum(copies_b) as nearby"),
        )
        .groupBy(*MAP_KEYS)
        .agg(
            F.expr("sum(inside) as points"),
            F.expr("count_if(inside > 0) as vessels"),
            F.expr("sum(nearby) as nearby_points"),
            F.expr("count(*) as nearby_vessels"),
        )
    )


def traffic_density(points: DataFrame) -> DataFrame:
    """Aggregate points, vessels and mean speed by map cell and course quadrant, with an 'all' subtotal per cell."""
    quadrant = F.get(F.lit(list(QUADRANTS)), F.floor(F.col("cog") / 90).cast("int"))
    direction = F.when(is_valid_course("cog"), quadrant).otherwise("unknown")
    cell_keys = ["lat_cell", "lon_cell"]
    return (
        points.groupBy(*map_cell(), direction.alias("direction"), "mmsi")
        .agg(F.expr("sum(copies) as points"), F.expr("sum(sog * copies) as sog_total"))
        .groupingSets([[*cell_keys, "direction"], cell_keys], *cell_keys, "direction")
        .agg(
            F.expr("sum(points) as points"),
            F.expr("count(distinct mmsi) as vessels"),
            F.expr("sum(sog_total) / sum(points) as mean_sog"),
        )
        .fillna("all", "direction")
    )


def _estimate_block_partitions(occupied_keys: DataFrame) -> int:
    """Estimate a partition count from the staged keys, so that task size stays bounded as traffic grows.

    Adaptive query execution would size partitions by shuffle bytes, before the keys are exploded to their neighbors.
    """
    default_parallelism = occupied_keys.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(occupied_keys.count() / OCCUPIED_KEYS_PER_TASK), default_parallelism
    )
