"""Position table built from the archive and the feed, with one row per vessel, timestamp and location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closequarters.functions.clock import utc_day
from closequarters.operators.cleaning import (
    FIX_COLUMNS,
    FIX_SCHEMA,
    POSITION_KEYS,
    TRACK_ORDER,
    get_track_columns,
)
from closequarters.sources.versioned import DayPartitionedTable, get_distinct_days
from closequarters.sources.workspace import staged


class PositionStore:
    """A position table partitioned by day. Both write methods expect valid parsed reports."""

    SCHEMA = (
        f"{FIX_SCHEMA}, sog double, cog double, nav_status string, name string, origin string, "
        "msg_id bigint, event_day date"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = DayPartitionedTable(spark, path, self.SCHEMA)

    def load_archive(self, archive: DataFrame) -> None:
        """Overwrite the table from the archive, keeping each position's first report in track order."""
        reports = archive.select("mmsi", *get_track_columns("nav_status"))
        archive_rows = reports.selectExpr(
            "*", "'archive' as origin", "bigint(null) as msg_id"
        )
        self._table.replace(_deduplicate_positions(archive_rows))

    def merge_feed(self, messages: DataFrame) -> None:
        """Upsert positions from messages with a ``msg_id``, rewriting only the affected day partitions.

        The highest ``msg_id`` takes precedence and is stored with the row, so merging feed batches is
        idempotent and order-independent.
        """
        feed_rows = messages.selectExpr(
            "mmsi",
            *get_track_columns("name"),
            "nav_status",
            "'feed' as origin",
            "msg_id",
        )
        with staged(
            feed_rows.withColumn("event_day", utc_day("event_time"))
        ) as incoming:
            days = get_distinct_days(incoming)
            self._table.replace(
                _deduplicate_positions(self._table.read(days).unionByName(incoming)),
                days,
            )

    def read(self) -> DataFrame:
        return self._table.read()


def _deduplicate_positions(df: DataFrame) -> DataFrame:
    attribute_columns = [
        name for name in TRACK_ORDER if name in df.columns and name not in FIX_COLUMNS
    ]
    # Bitwise NOT reverses the sort order of the ids and, unlike negation, cannot overflow.
    precedence = F.struct(
        F.isnull("msg_id"), F.bitwise_not("msg_id"), *attribute_columns, "msg_id"
    )
    origin = "if(min(origin) = max(origin), min(origin), 'both')"
    return (
        df.groupBy(*POSITION_KEYS)
        .agg(F.min(precedence).alias("winner"), F.expr(origin).alias("origin"))
        .select(
            *POSITION_KEYS,
            "winner.*",
            "origin",
            utc_day("event_time").alias("event_day"),
        )
    )
