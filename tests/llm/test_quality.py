"""The label model estimates labelling function accuracies, and the quality scorer agrees with held-out labels."""

import random

import numpy as np
import pytest

from closequarters.llm import queries
from closequarters.llm.documents import read_table
from closequarters.llm.quality import LabelModel, QualityModel, keep_good_documents
from tests.comparison import sorted_column_values
from tests.llm.corpus import make_documents, make_edge_case_rows, prose, words


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(9)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = (
        true_labels
        * np.where(rng.random((50_000, 5)) < accuracies, 1, -1)
        * (rng.random((50_000, 5)) < 0.8)
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.02)
    is_good = true_labels[:, 0] > 0
    assert ((model.posterior(votes) > 0.5) == is_good).mean() > (
        (votes.sum(axis=1) >= 0) == is_good
    ).mean() + 0.02


def test_scores_agree_with_held_out_labels(spark, large_sample_dir):
    labels_df = read_table(spark, large_sample_dir, "labels")
    scored_df = queries.quality_scores(spark, large_sample_dir).join(
        labels_df, "doc_id"
    )
    retention_by_label = dict(
        scored_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_by_label[1] > 0.995 and retention_by_label[0] < 0.05


def test_model_fitted_on_sample_drops_corrupted_text_and_keeps_prose(spark):
    rng = random.Random(10)
    # Synthetic, deliberately corrupted texts.
    corruptions = [
        lambda word: f"{word}#~#",
        lambda word: f"{word.upper()}?!",
        lambda word: f"{word} " * 6,
    ]
    corrupted_texts = [
        " ".join(map(corruptions[i % 3], prose(rng, 80).split())) for i in range(150)
    ]
    docs_df = make_documents(
        spark,
        enumerate(
            [*(prose(rng, rng.randint(20, 300)) for _ in range(600)), *corrupted_texts]
        ),
    )
    filtered_df = keep_good_documents(
        docs_df, QualityModel.fit(docs_df, sample_rows=300)
    )
    assert filtered_df.columns == docs_df.columns
    assert sorted_column_values(filtered_df, "doc_id") == list(range(600))


def test_drops_navigation_menus_even_when_followed_by_prose(spark):
    rng = random.Random(12)
    # Synthetic navigation bars.
    menus = [
        f"{' | '.join(words(rng, 40))}\n{prose(rng, i % 2 * 90)}" for i in range(120)
    ]
    docs_df = make_documents(
        spark,
        enumerate([*(prose(rng, rng.randint(20, 300)) for _ in range(600)), *menus]),
    )
    assert sorted_column_values(keep_good_documents(docs_df), "doc_id") == list(
        range(600)
    )


def test_drops_only_blank_texts_from_clean_corpus(spark):
    rng = random.Random(11)
    rows = [*make_edge_case_rows(), *((100 + i, prose(rng, 100)) for i in range(100))]
    expected = [
        {"doc_id": doc_id} for doc_id, text in rows if text and not text.isspace()
    ]
    assert sorted_column_values(
        keep_good_documents(make_documents(spark, rows)).select("doc_id"), "doc_id"
    ) == sorted_column_values(expected, "doc_id")


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_input_returns_no_rows(spark, rows):
    assert keep_good_documents(make_documents(spark, rows)).isEmpty()
