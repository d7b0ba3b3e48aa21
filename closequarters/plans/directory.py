"""Vessel directory with each vessel's first and last seen times and latest known name, type and size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closequarters.operators.parsing import REPORT_TYPES
from closequarters.operators.vessels import UNDEFINED_TYPE
from closequarters.sources.versioned import SnapshotTable

# Maps each attribute to the SQL predicate that a reported value must satisfy to be stored.
_VALID_VALUE_CONDITIONS = {
    "name": "name != ''",
    "ship_type": f"lower(trim(ship_type)) not in ('', '{UNDEFINED_TYPE}')",
    "length_m": "length_m > 0",
    "width_m": "width_m > 0",
}


class VesselDirectory:
    """Dimension table with one row per vessel.

    Each attribute is stored with its event time, so a late-arriving older report never overwrites a
    newer value. Upserts are therefore idempotent and order-independent.
    """

    SCHEMA = "mmsi bigint, first_seen timestamp, last_seen timestamp, " + ", ".join(
        f"{name} struct<as_of: timestamp, value: {REPORT_TYPES[name]}>"
        for name in _VALID_VALUE_CONDITIONS
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = SnapshotTable(spark, path, self.SCHEMA)

    def upsert(self, valid_reports: DataFrame) -> None:
        """Upsert valid parsed reports into the directory."""
        timestamped_attributes = (
            f"if({condition}, named_struct('as_of', event_time, 'value', {name}), null) as {name}"
            for name, condition in _VALID_VALUE_CONDITIONS.items()
        )
        updates = valid_reports.selectExpr(
            "mmsi",
            "event_time as first_seen",
            "event_time as last_seen",
            *timestamped_attributes,
        )
        latest_values = (
            F.max(name).alias(name) for name in ("last_seen", *_VALID_VALUE_CONDITIONS)
        )
        combined = self._table.read().unionByName(updates)
        self._table.replace(
            combined.groupBy("mmsi").agg(
                F.min("first_seen").alias("first_seen"), *latest_values
            )
        )

    def read(self) -> DataFrame:
        return self._table.read().withColumns(
            {name: F.col(f"{name}.value") for name in _VALID_VALUE_CONDITIONS}
        )
