"""Builders for test input. All vessels, names and tracks are synthetic."""

import csv
import io
import math
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from closequarters.operators.parsing import parse_reports
from closequarters.sources.dataset import (
    FEED_SCHEMA,
    RAW_COLUMNS,
    RAW_SCHEMA,
    TABLE_SCHEMAS,
)

ALDER = 211_000_001
BIRCH = 211_000_002
CEDAR = 211_000_003
DAMSON = 211_000_004
CENTER = (55.225, 14.245)
# Test times are offsets in seconds from this UTC midnight.
MIDNIGHT = datetime(2021, 12, 25)
SECONDS_PER_DAY = 86_400
NM_PER_DEGREE = 3440.065 * math.pi / 180

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(second: float) -> datetime:
    return MIDNIGHT + timedelta(seconds=second)


def seconds_since_midnight(timestamp: datetime) -> int:
    return round((timestamp - MIDNIGHT).total_seconds())


def place(
    north_nm: float = 0, east_nm: float = 0, origin: tuple[float, float] = CENTER
) -> tuple[float, float]:
    """Return the (lat, lon) position at the given offset from ``origin``, in nautical miles."""
    lon = origin[1] + east_nm / NM_PER_DEGREE / math.cos(math.radians(origin[0]))
    return origin[0] + north_nm / NM_PER_DEGREE, (lon + 180) % 360 - 180


def make_report(
    vessel: int, second: int, position: tuple[float, float] = CENTER, **fields: object
) -> dict:
    """Build a raw report for a vessel under way. Keyword arguments override raw fields."""
    defaults = {
        "report_time": f"{timestamp_at(second):%d/%m/%Y %H:%M:%S}",
        "mobile_type": "Class A",
        "mmsi": vessel,
        "latitude": f"{position[0]:.6f}",
        "longitude": f"{position[1]:.6f}",
        "nav_status": "Under way using engine",
        "sog": 10.0,
        "cog": 0.0,
    }
    values = dict.fromkeys(RAW_COLUMNS) | defaults | fields
    return {
        name: None if value is None else str(value) for name, value in values.items()
    }


def make_track(
    vessel: int,
    seconds: Iterable[int],
    through: tuple[float, float] = CENTER,
    at_second: int = 0,
    sog: float = 10.0,
    cog: float = 0.0,
    **fields: object,
) -> list[dict]:
    """Build raw reports along a straight course that passes the position ``through`` at ``at_second``."""
    north = math.cos(math.radians(cog)) * sog / 3600
    east = math.sin(math.radians(cog)) * sog / 3600
    positions = {
        second: place(
            north * (second - at_second), east * (second - at_second), through
        )
        for second in seconds
    }
    return [
        make_report(vessel, second, position, sog=sog, cog=cog, **fields)
        for second, position in positions.items()
    ]


def make_message(
    msg_id: int, report: dict, received_second: float, receiver: str | None = "rx-01"
) -> dict:
    """Build a feed message by adding delivery metadata to a raw report."""
    return {
        "msg_id": msg_id,
        "received_at": timestamp_at(received_second),
        "receiver": receiver,
        **report,
    }


def to_csv_lines(reports: Iterable[dict]) -> list[str]:
    """Serialize reports to CSV lines, starting with the header."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, RAW_COLUMNS, lineterminator="\n")
    writer.writeheader()
    writer.writerows(reports)
    return buffer.getvalue().split("\n")[:-1]


def write_lines(path: Path, lines: Iterable[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def make_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a flat DDL schema such as ``'id bigint, name string'``."""
    fields = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(fields.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, fields)


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_parsed_reports(spark: SparkSession, reports: Iterable[dict]) -> DataFrame:
    return parse_reports(make_dataframe(spark, reports, RAW_SCHEMA))


def make_parsed_messages(spark: SparkSession, messages: Iterable[dict]) -> DataFrame:
    return parse_reports(make_dataframe(spark, messages, FEED_SCHEMA), keep=["msg_id"])


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write the given tables to ``folder`` and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)
