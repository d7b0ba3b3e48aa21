"""Repeated rows as one row with a count.

Receivers repeat reports, and a stuck one can repeat a single report without end. Repeats count in
the results, but they travel through sorts and joins as one *counted row* with a ``copies`` column,
so a million copies of a report cost a window one row and a join one comparison.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closequarters.settings import get_shuffle_partitions

COPIES_PER_BLOCK = 100_000


def deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    """The distinct rows with their ``copies``. Copies are added up before the shuffle."""
    return rows.groupBy(rows.columns).agg(F.expr("count(*) as copies"))


def expand_duplicates(counted: DataFrame, most_copies: int | None = None) -> DataFrame:
    """Each counted row as often as its ``copies`` say.

    Only the copies beyond a row's first block are shuffled, which reads ``counted`` a second time. That is
    spared when the caller knows a bound, ``most_copies``, that fits one block.
    """
    columns = [name for name in counted.columns if name != "copies"]
    if most_copies is None or most_copies > COPIES_PER_BLOCK:
        counted = get_first_blocks(counted).union(get_overflow_blocks(counted))
    return counted.selectExpr("*", "explode(sequence(1, copies)) as copy_no").select(
        columns
    )


def get_first_blocks(counted: DataFrame) -> DataFrame:
    """Every row with no more copies than one task should spell out."""
    return counted.withColumn("copies", F.least("copies", F.lit(COPIES_PER_BLOCK)))


def get_overflow_blocks(counted: DataFrame) -> DataFrame:
    """The copies that ``first_blocks`` leaves out, in blocks that are spread over the cluster.

    The number of tasks is fixed, since adaptive execution would judge the blocks by their few bytes and
    hand them all to one.
    """
    starts = (
        f"explode(sequence({COPIES_PER_BLOCK}, copies - 1, {COPIES_PER_BLOCK})) as done"
    )
    return (
        counted.filter(F.col("copies") > COPIES_PER_BLOCK)
        .selectExpr("*", starts)
        .repartition(
            get_shuffle_partitions(counted.sparkSession), *counted.columns, "done"
        )
        .withColumn("copies", F.expr(f"least(copies - done, {COPIES_PER_BLOCK})"))
        .drop("done")
    )


def get_max_copies(counted: DataFrame) -> int:
    """The greatest ``copies`` of any row. Runs a job, which is cheap on a staged table."""
    return counted.agg(F.max("copies")).first()[0] or 0
