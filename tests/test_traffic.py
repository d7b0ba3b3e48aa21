"""Neighborhood point counts per map key are exact, and per-task load stays bounded as traffic grows."""

from itertools import product

from pyspark.sql import functions as F

from closequarters.analytics import traffic
from closequarters.operators.cleaning import FIX_SCHEMA
from tests.comparison import group_rows, to_records
from tests.fleet import ALDER, BIRCH, CENTER, timestamp_at, make_dataframe


def test_neighborhood_counts_are_exact_with_bounded_keys_per_task(spark, monkeypatch):
    keys_per_task = 25
    vessel_copies = ((ALDER, 1), (BIRCH, 2))
    monkeypatch.setattr(traffic, "OCCUPIED_KEYS_PER_TASK", keys_per_task, raising=False)
    rows = [
        (mmsi, timestamp_at(300 * i), *CENTER, copies)
        for i in range(500)
        for mmsi, copies in vessel_copies
    ]
    points = make_dataframe(spark, rows, f"{FIX_SCHEMA}, copies bigint")

    actual = to_records(
        traffic.count_neighborhood_points(points).withColumn(
            "task", F.spark_partition_id()
        )
    )
    points_by_key = group_rows(traffic.with_map_keys(points), *traffic.MAP_KEYS)
    expected = [
        (*neighbor_key, 3)
        for key in points_by_key
        for neighbor_key in product(*(range(coord - 1, coord + 2) for coord in key))
    ]
    assert sorted(tuple(row.values())[:-1] for row in actual) == sorted(expected)
    assert max(map(len, group_rows(actual, "task").values())) <= 2 * 27 * keys_per_task
