"""Tests that sketch estimates stay within their documented error bounds."""

import math
from collections import Counter
from datetime import date

import pytest

from closequarters.analytics.estimates import (
    VesselCountSketches,
    find_frequent_transmitters,
    separation_quantiles,
)
from closequarters.operators.candidates import find_candidates
from closequarters.operators.cleaning import FIX_SCHEMA
from tests.comparison import sorted_column_values, to_records
from tests.fleet import ALDER, BIRCH, CEDAR, timestamp_at, make_dataframe, place


def assert_percentiles(rows, estimate_col, count_col, values):
    """Assert that percentile estimates are non-decreasing and have a rank error of at most 0.5%."""
    values, rows = sorted(values), sorted(rows, key=lambda row: row["percentile_no"])
    assert [row[estimate_col] for row in rows] == sorted_column_values(
        rows, estimate_col
    )
    for row in rows:
        quantile = row["percentile_no"] / 100
        size = len(values)
        min_rank = max(math.floor((quantile - 0.005) * size), 1)
        max_rank = min(math.ceil((quantile + 0.005) * size), size)
        assert row[count_col] == size
        assert (
            values[min_rank - 1] - 1e-9
            <= row[estimate_col]
            <= values[max_rank - 1] + 1e-9
        )


def test_quantiles_weight_duplicates_without_exploding_rows(spark):
    offsets_and_copies = {
        ALDER: (0, 10**6),
        BIRCH: (0.1, 10**6),
        CEDAR: (-0.2, 250_000),
    }
    points = [
        (mmsi, timestamp_at(0), *place(north), count)
        for mmsi, (north, count) in offsets_and_copies.items()
    ]
    actual = to_records(
        separation_quantiles(
            find_candidates(
                make_dataframe(spark, points, f"{FIX_SCHEMA}, copies bigint")
            )
        )
    )
    assert sorted_column_values(actual, "candidates") == [10**12 + 250_000 * 10**6] * 5
    assert sorted_column_values(actual, "distance_nm") == pytest.approx(
        [0.1, 0.1, 0.1, 0.1, 0.2]
    )


def test_stored_sketches_estimate_distinct_vessels_over_date_range(spark, tmp_path):
    # Three days of 40,000 vessels each, with a 50% overlap between consecutive days.
    reports_df = spark.range(120_000).selectExpr(
        "id % 40000 + id div 40000 * 20000 as mmsi",
        "timestamp_seconds(id div 40000 * 86400) as event_time",
        "1D as lat",
        "1D as lon",
    )
    sketches = VesselCountSketches(spark, str(tmp_path))
    sketches.add_days(reports_df)
    sketches.add_days(reports_df.filter("unix_seconds(event_time) = 86400"))
    (cell,) = sketches.between(date(1970, 1, 2), date(1970, 1, 3)).collect()
    assert cell.reports == 80_000 and abs(cell.vessels - 60_000) < 0.05 * 60_000


def test_finds_frequent_transmitters_when_cardinality_exceeds_sketch_capacity(spark):
    heavy_hitter_cases = "case when id % 3 = 0 then '7' when id % 3000 = 1 then '7.0' when id % 999 = 2 then '8'"
    raw_df = spark.range(300_000).selectExpr(
        f"{heavy_hitter_cases} when id % 2100 = 4 then '9' else string(id + 10) end as mmsi"
    )
    exact_counts = Counter(
        int(float(text)) for text in raw_df.toArrow()["mmsi"].to_pylist()
    )
    actual = to_records(
        find_frequent_transmitters(raw_df.union(spark.sql("values ('junk'), (null)")))
    )
    assert sorted_column_values(actual, "mmsi") == [7, 8]
    for row in actual:
        assert (
            row["total_reports"] == 300_000
            and abs(row["reports"] - exact_counts[row["mmsi"]]) <= 150
        )
