"""Derive each vessel's most frequently reported name, type and length, weighting points by ``copies``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closequarters.operators.pairs import join_vessel_attributes

UNKNOWN_NAME = "Unknown"
UNDEFINED_TYPE = "undefined"


def get_most_frequent(points_df: DataFrame, column: str) -> DataFrame:
    """Return the mode of ``column`` for each ``mmsi``, breaking ties by the smallest value.

    ``frequency`` is the number of points with that value, and ``variants`` is the number of distinct values.
    """
    return (
        points_df.groupBy("mmsi", column)
        .agg(F.expr("-sum(copies) as rarity"))
        .groupBy("mmsi")
        .agg(
            F.min(F.struct("rarity", column)).alias("usual"),
            F.expr("count(*) as variants"),
        )
        .selectExpr("mmsi", f"usual.{column}", "-usual.rarity as frequency", "variants")
    )


def get_vessel_names(points_df: DataFrame) -> DataFrame:
    """Return the most frequent name for each vessel that reported one."""
    names_df = get_most_frequent(points_df.filter("name != ''"), "name")
    return names_df.withColumnsRenamed(
        {"frequency": "name_points", "variants": "distinct_names"}
    )


def get_vessel_types(points_df: DataFrame) -> DataFrame:
    """Return the most frequent lowercased ``ship_type`` for each vessel that reported one."""
    normalized_df = points_df.withColumn("ship_type", F.lower(F.trim("ship_type")))
    known_types_df = normalized_df.filter(~F.col("ship_type").isin("", UNDEFINED_TYPE))
    return get_most_frequent(known_types_df, "ship_type").select("mmsi", "ship_type")


def get_vessel_lengths(points_df: DataFrame) -> DataFrame:
    """Return the most frequent ``length_m`` for each vessel that reported one."""
    return get_most_frequent(points_df.filter("length_m > 0"), "length_m").select(
        "mmsi", "length_m"
    )


def fill_missing_names(candidates_df: DataFrame, points_df: DataFrame) -> DataFrame:
    """Fill an empty ``name_a`` or ``name_b`` with the vessel's most frequent name, defaulting to 'Unknown'."""
    names_df = get_vessel_names(points_df).selectExpr("mmsi", "name as usual_name")
    filled_names = {
        f"name_{side}": F.expr(
            f"coalesce(nullif(name_{side}, ''), usual_name_{side}, '{UNKNOWN_NAME}')"
        )
        for side in "ab"
    }
    return (
        join_vessel_attributes(candidates_df, names_df)
        .withColumns(filled_names)
        .select(candidates_df.columns)
    )
