"""Tests that models beat their baselines on held-out data without data leakage."""

from collections import Counter
from datetime import UTC
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from closequarters.models.forecast import backtest
from closequarters.models.patterns import FEATURES, cluster_voyages
from closequarters.models.verdicts import train_verdict_model, predict_verdicts
from closequarters.operators.cleaning import clean_points
from closequarters.queries import models
from closequarters.queries.inputs import read_valid_archive
from closequarters.sources.dataset import read_table
from tests.brute_force import distance_nm
from tests.comparison import (
    assert_same_rows,
    sorted_column_values,
    group_rows,
    to_records,
    run_sql,
)
from tests.fleet import (
    ALDER,
    MIDNIGHT,
    timestamp_at,
    make_dataframe,
    place,
    make_track,
    make_parsed_reports,
)


def accuracy_gain_over_baseline(rows, label_col, prediction_col):
    train_label_counts = Counter(
        row[label_col] for row in rows if row["split"] == "train"
    )
    test_rows = [row for row in rows if row["split"] == "test"]
    assert all(
        row[prediction_col] in train_label_counts and 0 <= row["confidence"] <= 1
        for row in rows
    )
    majority_label = train_label_counts.most_common(1)[0][0]
    return mean(row[prediction_col] == row[label_col] for row in test_rows) - mean(
        majority_label == row[label_col] for row in test_rows
    )


def test_verdict_model_beats_majority_class_baseline(spark, large_sample_dir):
    reviews = group_rows(
        run_sql("select * from encounter_reviews", large_sample_dir), "review_id"
    )
    predictions = group_rows(
        models.review_verdict_model(spark, large_sample_dir), "review_id"
    )
    assert predictions.keys() == reviews.keys()
    rows = [row | reviews[review_id][0] for review_id, (row,) in predictions.items()]
    assert accuracy_gain_over_baseline(rows, "verdict", "predicted_verdict") >= 0.15


def test_verdict_model_ignores_test_labels_and_latest_saved_model_reproduces_predictions(
    spark, awkward_dir, tmp_path
):
    reviews_df = read_table(spark, awkward_dir, "encounter_reviews")
    valid_df = read_valid_archive(spark, awkward_dir)
    train_verdict_model(
        reviews_df.withColumn("verdict", F.lit("outdated")),
        valid_df,
        f"{tmp_path}/model",
    )
    predictions_df = train_verdict_model(reviews_df, valid_df, f"{tmp_path}/model")
    relabeled_df = reviews_df.withColumn(
        "verdict", F.expr("if(review_id % 5 = 0, concat(verdict, '?'), verdict)")
    )
    assert_same_rows(
        train_verdict_model(relabeled_df.repartition(3), valid_df, f"{tmp_path}/other"),
        predictions_df,
    )
    assert_same_rows(
        predict_verdicts(reviews_df.drop("verdict"), valid_df, f"{tmp_path}/model"),
        predictions_df.drop("split"),
    )


@pytest.mark.parametrize("verdict", [None, "routine"])
def test_verdict_model_predicts_sole_class_or_null_when_unlabeled(
    spark, awkward_dir, empty_dir, tmp_path, verdict
):
    reviews_df = read_table(spark, awkward_dir, "encounter_reviews").withColumn(
        "verdict", F.lit(verdict).cast("string")
    )
    predictions_df = train_verdict_model(
        reviews_df, read_valid_archive(spark, empty_dir), f"{tmp_path}/model"
    )
    assert sorted_column_values(predictions_df, "predicted_verdict") == [verdict] * 60


def test_ship_type_model_ignores_test_labels(spark, sample_dir, tmp_path):
    relabeled_type = F.expr(
        "if(try_cast(mmsi as double) % 5 = 0, 'Made-up type', ship_type)"
    )
    reports_df = read_table(spark, sample_dir, "ais_reports").withColumn(
        "ship_type", relabeled_type
    )
    reports_df.write.parquet(f"{tmp_path}/ais_reports.parquet")
    relabeled_df, original_df = (
        models.ship_type_model(spark, data_dir)
        for data_dir in (str(tmp_path), sample_dir)
    )
    assert set(
        sorted_column_values(relabeled_df.filter("split = 'test'"), "declared_type")
    ) == {"made-up type"}
    assert_same_rows(
        *(df.drop("declared_type", "split") for df in (relabeled_df, original_df))
    )


def test_forecast_follows_learned_turn_without_lookahead(spark):
    def make_turning_track(mmsi, turn_second, onward_course):
        turn_point = place(0.5, 0.5)
        northbound_leg = make_track(
            mmsi,
            range(turn_second - 1230, turn_second, 60),
            turn_point,
            turn_second,
            sog=12,
        )
        return northbound_leg + make_track(
            mmsi,
            range(turn_second + 30, turn_second + 1200, 60),
            turn_point,
            turn_second,
            12,
            onward_course,
        )

    history = [
        report
        for idx in range(2, 14)
        for report in make_turning_track(ALDER + idx, -6000 * idx, 90)
    ]
    reports_df = make_parsed_reports(
        spark,
        [
            *history,
            *make_turning_track(ALDER, 6000, 90),
            *make_turning_track(ALDER + 1, 6000, 270),
        ],
    )
    forecasts = to_records(
        backtest(clean_points(reports_df, through="cog"), MIDNIGHT.replace(tzinfo=UTC))
    )
    typical, outlier = sorted(
        (row for row in forecasts if row["minute_time"] == timestamp_at(6000)),
        key=lambda row: row["mmsi"],
    )
    assert typical["error_nm"] < outlier["error_nm"] - 0.5
    assert (typical["predicted_lat"], typical["predicted_lon"]) == (
        outlier["predicted_lat"],
        outlier["predicted_lon"],
    )


def best_k_means_cost(points):
    rng, costs = np.random.default_rng(0), []
    for _ in range(100):
        centers = points[rng.choice(len(points), 8, replace=False)]
        for _ in range(25):
            squared_distances = ((points[:, None] - centers) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centers = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_identical_voyages_share_one_cluster(spark):
    schema = "mmsi bigint, start_time timestamp, " + ", ".join(
        f"{feature} double" for feature in FEATURES
    )
    voyages = [
        (ALDER + idx, timestamp_at(0), 55.1, 14.1, 55.3, 14.3, 9.9) for idx in range(3)
    ]
    clustered_df = cluster_voyages(make_dataframe(spark, voyages, schema))
    assert (
        clustered_df.select("cluster_no", "squared_distance").collect()
        == [(0, 0.0)] * 3
    )
