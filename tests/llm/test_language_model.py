"""Tests for the language model's token counts, probability normalization and held-out scores."""

import math
import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from closequarters.llm import queries
from closequarters.llm.documents import read_table
from closequarters.llm.language_model import LanguageModel, Tokens
from tests.comparison import assert_same_rows, sorted_column_values, to_records
from tests.llm.corpus import make_documents, make_edge_case_rows, split

UNIGRAM_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


def expected_unigram_scores(train_rows, rows):
    counts = Counter(
        token
        for _, text in train_rows
        for token in [*split(text, lower_case=True), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        freqs = [counts[token] for token in [*split(text, lower_case=True), None]]
        score = math.fsum(math.log10((count + 1) / smoothed_total) for count in freqs)
        yield dict(
            zip(
                UNIGRAM_COLUMNS,
                (doc_id, len(freqs), sum(map(bool, freqs)), counts.total(), score),
            )
        )


def make_agreement_phrases(rng, matched=True):
    """Generate three-word phrases in which the first word determines the third, regardless of the second."""
    pairs = [
        (word_id := rng.randrange(8), word_id if matched else 7 - word_id)
        for _ in range(40)
    ]
    return " ".join(
        f"a{first} b{rng.randrange(500)} c{third}" for first, third in pairs
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(16)
    return LanguageModel.fit(
        make_documents(
            spark, [(doc_id, make_agreement_phrases(rng)) for doc_id in range(3000)]
        )
    )


def test_skip_gram_features_learn_non_adjacent_dependency(spark, model):
    rows = [
        (matched, make_agreement_phrases(random.Random(17), matched))
        for matched in (0, 1)
    ]
    mismatched_doc, matched_doc = (
        model.score(make_documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert abs(matched_doc.base_score - mismatched_doc.base_score) < 1
    assert (
        matched_doc.score > mismatched_doc.score + 20
        and matched_doc.score > matched_doc.base_score + 50
    )


@pytest.mark.parametrize("context", ["", "a1", "a3 b20", "never seen"])
def test_next_token_probabilities_sum_to_one(model, context):
    class_starts = model.softmax.class_starts
    masses = model.softmax.class_masses
    # Add-one smoothing: a class's mass is the sum of (count + 1) over its words, plus one for its unknown word.
    assert masses.sum() == model.train_tokens + model.distinct_tokens + len(
        class_starts
    )
    tokens = Tokens(pa.array([f"{context} next"] * len(class_starts)))
    next_positions = tokens.bounds[:-1] + len(context.split())
    tokens.ranks[next_positions] = class_starts
    assert 10 ** model.softmax.log10_per_count(tokens)[
        next_positions
    ] @ masses == pytest.approx(1, abs=1e-5)


def test_edge_case_counts_are_exact_when_most_words_need_a_join(spark):
    rows = make_edge_case_rows()
    scored = LanguageModel.fit(make_documents(spark, rows[::2]), most_common=50).score(
        make_documents(spark, rows)
    )
    assert_same_rows(
        scored.select(*UNIGRAM_COLUMNS), expected_unigram_scores(rows[::2], rows)
    )
    assert all(-math.inf < score < 0 for score in sorted_column_values(scored, "score"))


def test_empty_model_assigns_probability_one_to_unknown_words(spark):
    empty_model = LanguageModel.fit(make_documents(spark, []))
    assert empty_model.score(make_documents(spark, [])).isEmpty()
    assert empty_model.score(make_documents(spark, [(1, "two words")])).collect() == [
        (1, 3, 0, 0, 0.0, 0.0)
    ]


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    scored = queries.language_model_scores(spark, sample_dir)
    expected = expected_unigram_scores(
        [row for row in rows if row.doc_id not in held_out_ids], rows
    )
    assert_same_rows(scored.select(*UNIGRAM_COLUMNS), expected)
    held_out_rows = to_records(scored.filter("held_out"))
    assert set(sorted_column_values(held_out_rows, "doc_id")) == held_out_ids
    assert sum(sorted_column_values(held_out_rows, "score")) - sum(
        sorted_column_values(held_out_rows, "base_score")
    ) > 0.15 * sum(sorted_column_values(held_out_rows, "n_tokens"))
