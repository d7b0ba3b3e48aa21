"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from closequarters.operators.filters import filter_area_positions
from closequarters.queries import cleaning, detection, encounters, quality, traffic
from closequarters.queries.inputs import read_valid_archive
from closequarters.sources.workspace import stage
from tests.metrics import count_shuffled_rows


@pytest.fixture
def executed_plan(spark, configure, capsys):
    """Provide a function that executes a DataFrame and returns its final adaptive (AQE) plan."""
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def execute_and_explain(df):
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return execute_and_explain


@pytest.mark.parametrize(
    "query",
    [
        cleaning.clean_positions,
        quality.identity_clashes,
        traffic.vessel_voyages,
        traffic.area_visits,
    ],
)
def test_scans_archive_once_without_python_udfs(
    spark, awkward_dir, executed_plan, query
):
    plan = executed_plan(query(spark, awkward_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Arrow|SinglePartition", plan)


def test_clean_positions_uses_two_shuffles_plus_small_boundary_shuffle(
    spark, sample_dir
):
    positions_df = cleaning.clean_positions(spark, sample_dir)
    positions_df.collect()
    boundary_count, sliced_count, dedup_count = sorted(
        count_shuffled_rows(positions_df._jdf.queryExecution()).values()
    )
    assert boundary_count < sliced_count / 10 and sliced_count <= dedup_count


def test_scan_prunes_unused_columns(spark, awkward_dir, executed_plan):
    plan = executed_plan(cleaning.clean_count(spark, awkward_dir))
    scanned_columns = re.findall(r"(\w+):string", plan.split("ReadSchema")[1])
    assert scanned_columns == [
        "report_time",
        "mmsi",
        "latitude",
        "longitude",
        "nav_status",
        "sog",
    ]


def test_filters_do_not_reparse_raw_columns(spark, awkward_dir, executed_plan):
    assert (
        executed_plan(cleaning.moving_positions(spark, awkward_dir)).count(
            "RLIKE(latitude"
        )
        == 1
    )


def test_area_filter_is_pushed_down_on_typed_table(spark, awkward_dir, executed_plan):
    plan = executed_plan(
        filter_area_positions(stage(read_valid_archive(spark, awkward_dir))).agg(
            F.count("*")
        )
    )
    pushed_filters = plan.split("PushedFilters")[1].split("ReadSchema")[0]
    assert (
        "GreaterThanOrEqual(lat,54.39" in pushed_filters
        and "LessThanOrEqual(lon,15.70" in pushed_filters
    )


def test_proximity_join_reuses_one_exchange_for_both_sides(
    spark, awkward_dir, executed_plan
):
    plan = executed_plan(detection.encounter_candidates(spark, awkward_dir))
    assert (
        plan.count("SortMergeJoin [cell_a")
        == plan.count("FileScan")
        == plan.count("ReusedExchange")
        == 1
    )
    assert not re.search("Broadcast|Cartesian|Python", plan)


def test_daily_top_n_applies_partial_limit_before_shuffle(
    spark, awkward_dir, executed_plan
):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        executed_plan(encounters.daily_closest_pairs(spark, awkward_dir)),
    )
