"""Exact medians and percentiles of groups that may be too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def get_values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    ranks: Mapping[str, str],
    weight: str = "1L",
    size: str = "",
) -> DataFrame:
    """Return the values at the given ascending ranks for each key. Inputs must not be null.

    ``ranks`` maps each output column to a 1-based rank, given as a SQL expression of the group size ``n``.
    The first pass builds a fine-grained histogram to locate each rank's bin, and the second sorts only
    the distinct values in those bins, so the input is read twice. Each row counts ``weight`` times, and
    ``size`` optionally names an output column for ``n``.
    """
    # Bins are 0.1 percent wide at every magnitude, so the value range need not be known in advance.
    bin_expr = f"floor(asinh({value} * 1e9) * 1000) as bin"
    binned_df = df.selectExpr(
        *keys, f"{value} as value", f"{weight} as weight", bin_expr
    )
    weighted_count = F.sum("weight").alias("count")
    rank_entries = ", ".join(f"'{name}', {rank}" for name, rank in ranks.items())
    key_window = Window.partitionBy(*keys)
    target_bins_df = (
        binned_df.groupBy(*keys, "bin")
        .agg(weighted_count)
        .withColumns(
            {
                "n": F.sum("count").over(key_window),
                "below": F.sum("count").over(key_window.orderBy("bin"))
                - F.col("count"),
            }
        )
        .selectExpr("*", f"explode(map({rank_entries})) as (target, position)")
        .filter("position - below between 1 and count")
        .selectExpr(*keys, "bin", "n", "target", "position - below as position")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys, "target").orderBy("value")
    )
    rank_values = (
        F.expr(f"min(if(target = '{name}', value, null)) as {name}") for name in ranks
    )
    return (
        binned_df.join(target_bins_df, [*keys, "bin"])
        .groupBy(*keys, "n", "target", "position", "value")
        .agg(weighted_count)
        .withColumn("reached", cumulative_count)
        .filter("reached >= position")
        .groupBy(*keys)
        .agg(*rank_values, *([F.max("n").alias(size)] if size else []))
    )
