"""Match locations to harbors with a grid join that scales to any number of harbors.

Both public functions require distinct rows in ``locations``. Ties are broken by the lowest ``harbor_id``.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closequarters.functions.geo import HALF_CIRCUMFERENCE_NM, haversine_nm
from closequarters.operators.grid import explode_to_cells, place_extents
from closequarters.sources.workspace import stage

SEARCH_RADII_NM = (48.0, 384.0, 3072.0, HALF_CIRCUMFERENCE_NM + 1)


def with_harbor(
    locations: DataFrame, harbors: DataFrame, lat_col: str = "lat", lon_col: str = "lon"
) -> DataFrame:
    """Add the ``harbor_id`` of the nearest harbor whose radius covers the location, or null if none does."""
    max_radius_nm = harbors.agg(F.max("radius_nm")).first()[0] or 0.0
    matched = _find_nearest_within_radius(
        locations,
        harbors,
        lat_col,
        lon_col,
        F.col("radius_nm"),
        max(4 * max_radius_nm, 1.0),
    )
    return matched.select(*locations.columns, "nearest.harbor_id")


def with_nearest_harbor(
    locations: DataFrame, harbors: DataFrame, lat_col: str = "lat", lon_col: str = "lon"
) -> DataFrame:
    """Add ``nearest_harbor_id`` and ``harbor_distance_nm`` at any distance; null only if there are no harbors.

    The search radius grows iteratively, and each iteration searches only the unmatched locations.
    """
    matched_dfs, remaining = [], locations
    for radius_nm in SEARCH_RADII_NM:
        nearest = stage(
            _find_nearest_within_radius(
                remaining, harbors, lat_col, lon_col, F.lit(radius_nm), radius_nm
            )
        )
        matched_dfs.append(nearest.filter("nearest is not null"))
        unmatched = nearest.filter("nearest is null")
        if unmatched.isEmpty():
            break
        remaining = unmatched.drop("nearest")
    return reduce(DataFrame.unionByName, matched_dfs, unmatched).selectExpr(
        *locations.columns,
        "nearest.harbor_id as nearest_harbor_id",
        "nearest.distance_nm as harbor_distance_nm",
    )


def _find_nearest_within_radius(
    locations: DataFrame,
    harbors: DataFrame,
    lat_col: str,
    lon_col: str,
    radius_nm: Column,
    cell_nm: float,
) -> DataFrame:
    harbor_buffers = harbors.select(
        F.col("harbor_id").alias("circle"),
        "center_lat",
        "center_lon",
        radius_nm.alias("reach_nm"),
    )
    harbor_cells = explode_to_cells(
        harbor_buffers, place_extents("center_lat", "center_lon", "reach_nm", cell_nm)
    )
    distance = haversine_nm(lat_col, lon_col, "center_lat", "center_lon")
    join_condition = (F.col("own_cell") == F.col("cell")) & (
        distance <= F.col("reach_nm")
    )
    match = F.when(
        F.isnotnull("circle"),
        F.struct(distance.alias("distance_nm"), F.col("circle").alias("harbor_id")),
    )
    return (
        explode_to_cells(locations, place_extents(lat_col, lon_col, 0.0, cell_nm))
        .withColumnRenamed("cell", "own_cell")
        .join(harbor_cells, join_condition, "left")
        .groupBy(locations.columns)
        .agg(F.min(match).alias("nearest"))
    )
