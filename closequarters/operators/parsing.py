"""Parse raw string reports into typed columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closequarters.functions.columns import evaluate_once
from closequarters.functions.text import decimal_number, report_time, whole_number

REPORT_TYPES = {
    "event_time": "timestamp",
    "mobile_type": "string",
    "mmsi": "bigint",
    "lat": "double",
    "lon": "double",
    "nav_status": "string",
    "sog": "double",
    "cog": "double",
    "name": "string",
    "ship_type": "string",
    "length_m": "double",
    "width_m": "double",
}
REPORT_COLUMNS = tuple(REPORT_TYPES)
REPORT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in REPORT_TYPES.items()
)


def parse_reports(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the ``keep`` columns followed by the typed report columns. Malformed values become null."""
    # Parse filter columns once, and the remaining columns only for rows that pass. Position and speed go
    # first because their filters are the most selective, and Spark applies each filter right after its inputs.
    position_and_speed = evaluate_once(
        lat=decimal_number("latitude"),
        lon=decimal_number("longitude"),
        sog=decimal_number("sog"),
    )
    time_and_mmsi = evaluate_once(
        event_time=report_time("report_time"), mmsi=whole_number("mmsi")
    )
    passthrough_cols = (
        *keep,
        "mobile_type",
        "nav_status",
        "cog",
        "vessel_name",
        "ship_type",
        "length_m",
        "width_m",
    )
    positions_df = raw_df.select(
        *passthrough_cols, "report_time", "mmsi", position_and_speed
    )
    reports_df = positions_df.select(
        *passthrough_cols, "lat", "lon", "sog", time_and_mmsi
    )
    detail_exprs = {
        "nav_status": F.expr("lower(coalesce(nav_status, ''))"),
        "name": F.expr("trim(coalesce(vessel_name, ''))"),
        **{name: decimal_number(name) for name in ("cog", "length_m", "width_m")},
    }
    return reports_df.withColumns(detail_exprs).select(*keep, *REPORT_COLUMNS)
