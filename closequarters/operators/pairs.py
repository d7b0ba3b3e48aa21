"""Helpers for DataFrames of pairs, where each side's columns are suffixed ``_a`` or ``_b``."""

from pyspark.sql import DataFrame

PAIR_KEYS = ("mmsi_a", "mmsi_b")


def with_suffix(df: DataFrame, suffix: str) -> DataFrame:
    """Append a suffix to every column name to identify one side of a pair."""
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))


def explode_pair_vessels(pairs: DataFrame) -> DataFrame:
    """Explode each pair into two rows, one for each vessel's ``mmsi``."""
    return pairs.selectExpr("*", "explode(array(mmsi_a, mmsi_b)) as mmsi")


def join_vessel_attributes(pairs: DataFrame, vessels: DataFrame) -> DataFrame:
    """Left join vessel attributes onto both sides of each pair. Unmatched vessels get nulls."""
    for side in "ab":
        pairs = pairs.join(with_suffix(vessels, side), f"mmsi_{side}", "left")
    return pairs
