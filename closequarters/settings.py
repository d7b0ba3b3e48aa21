"""Spark session settings for partitioning and skew handling. They do not affect results."""

from pyspark.sql import SparkSession

from closequarters.functions.clock import SECONDS_PER_DAY

SLICE_SETTING = "spark.closequarters.sliceSeconds"
HOT_KEY_SETTING = "spark.closequarters.busyKeyRows"
MAX_SLICE_SECONDS = 3600
SECONDS_PER_MONTH = 31 * SECONDS_PER_DAY


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_slice_seconds(spark: SparkSession) -> int:
    """Return the length of the time slices into which a hot key's track is split for sorting.

    Unless overridden by ``SLICE_SETTING``, a month has at least as many slices as there are shuffle partitions.
    This distributes a hot key across all tasks, regardless of cluster size.
    """
    default_seconds = min(
        max(SECONDS_PER_MONTH // get_shuffle_partitions(spark), 1), MAX_SLICE_SECONDS
    )
    return int(spark.conf.get(SLICE_SETTING, None) or default_seconds)


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as a hot key."""
    return int(spark.conf.get(HOT_KEY_SETTING, "1000000"))
