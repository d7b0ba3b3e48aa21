"""Helpers for comparing results as multisets of rows, with a floating-point tolerance."""

import math
from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from closequarters.queries.definitions import build_standalone_sql
from closequarters.sources.dataset import TABLE_SCHEMAS

Rows = DataFrame | pa.Table | Iterable[dict]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("set TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(name: str, data_dir: str) -> list[dict]:
    """Run one of the library's SQL definitions and return its rows."""
    return to_records(run_sql(build_standalone_sql(name), data_dir))


def to_records(rows: Rows) -> list[dict]:
    """Convert rows to dictionaries, normalizing timestamps to naive UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    return [_plain(row) for row in rows]


def sorted_column_values(rows: Rows, column: str) -> list:
    """Return a column's values in ascending order, nulls first."""
    return sorted((row[column] for row in to_records(rows)), key=_sort_key)


def group_rows(rows: Rows, *keys: str) -> dict[tuple, list[dict]]:
    """Group rows by the key columns, preserving input order within each group."""
    groups = defaultdict(list)
    for row in to_records(rows):
        groups[tuple(row[key] for key in keys)].append(row)
    return dict(groups)


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that both inputs have the same columns and rows, counting duplicates and ignoring order."""
    actual, expected = (
        sorted(to_records(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"\n found: {actual_row}\nwanted: {expected_row}"


def _plain(value: Any) -> Any:
    if isinstance(value, dict):
        return {name: _plain(item) for name, item in value.items()}
    if isinstance(value, list):
        return [_plain(item) for item in value]
    if isinstance(value, datetime) and value.tzinfo:
        return (value - value.utcoffset()).replace(tzinfo=None)
    return value


def _row_sort_key(row: dict) -> list:
    """Build a sort key with non-float columns first, so rounding errors rarely affect how rows are paired."""
    values = [value for _, value in sorted(row.items())]
    exact_values = [None if isinstance(value, float) else value for value in values]
    return [_sort_key(value) for value in (*exact_values, *values)]


def _sort_key(value: Any) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, dict):
        return (1, _row_sort_key(value))
    if isinstance(value, list):
        return (1, [_sort_key(item) for item in value])
    return (1, round(value, 8) if isinstance(value, float) else value)


def _is_close(found: Any, wanted: Any) -> bool:
    if isinstance(found, dict) and isinstance(wanted, dict):
        return found.keys() == wanted.keys() and all(
            _is_close(found[name], wanted[name]) for name in found
        )
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
