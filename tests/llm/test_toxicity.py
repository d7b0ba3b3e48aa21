"""The toxicity model is trained with positive-unlabelled (PU) learning. All insults are synthetic."""

import random
import string
import zlib

import pyarrow.parquet as pq
import pytest

from closequarters.llm import queries
from closequarters.llm.documents import TABLE_SCHEMAS, read_table
from closequarters.llm.toxicity import ToxicityModel
from tests.comparison import assert_same_rows, sorted_column_values, to_records
from tests.fleet import make_arrow_table
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    make_edge_case_rows,
    prose,
    words,
)


def insulting(chance, length):
    insults = [
        f"{chance.choice(('Grumph', 'blorx', 'snivv'))}{suffix}!"
        for suffix in words(chance, 2 + length // 60)
    ]
    return " ".join([*prose(chance, length).split(), *insults])


def make_mixed_toxicity_samples(chance, count):
    """Generate (doc_id, text) rows in which every eighth document is toxic."""
    return [
        (i, (prose if i % 8 else insulting)(chance, chance.randint(10, 300)))
        for i in range(count)
    ]


def make_rare_words(chance, count):
    return " ".join(
        "".join(chance.choices(string.ascii_lowercase, k=10)) for _ in range(count)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(12)
    toxic_rows = [(i, insulting(rng, 100)) for i in range(80)]
    return ToxicityModel.fit(
        make_documents(spark, toxic_rows),
        make_documents(spark, make_mixed_toxicity_samples(rng, 1600)),
        1 / 8,
        sample_rows=1000,
    )


def test_flags_unseen_insult_variants_without_false_positives(spark, model):
    flagged_df = make_documents(
        spark, make_mixed_toxicity_samples(random.Random(13), 400)
    ).filter(model.score() >= 0.7)
    assert sorted_column_values(flagged_df, "doc_id") == list(range(0, 400, 8))


def test_edge_cases_score_low_and_long_texts_are_not_truncated(spark, model):
    rng = random.Random(14)
    rows = [*make_edge_case_rows(), (99, f"{prose(rng, 5000)} {insulting(rng, 3000)}")]
    scores = to_records(
        make_documents(spark, rows).select("doc_id", model.score().alias("score"))
    )
    assert all(
        0.9 < row["score"] <= 1 if row["doc_id"] == 99 else 0 <= row["score"] < 0.1
        for row in scores
    )


@pytest.mark.parametrize("edits", [0, 40])
def test_fit_deduplicates_heavily_repeated_long_toxic_text(spark, edits):
    rng = random.Random(16)
    benign_text = make_rare_words(rng, 2500)
    long_toxic_text = f"{benign_text} blorx!"
    duplicates = [
        (i, apply_random_edits(rng, long_toxic_text, edits)) for i in range(1000, 1400)
    ]
    toxic_rows = [(i, insulting(rng, 100)) for i in range(50)] + duplicates[::2]
    corpus = make_mixed_toxicity_samples(rng, 800) + duplicates
    fitted_model = ToxicityModel.fit(
        make_documents(spark, toxic_rows), make_documents(spark, corpus), 500 / 1200
    )
    baseline_model = ToxicityModel.fit(
        make_documents(spark, toxic_rows[:51]),
        make_documents(spark, corpus[:801]),
        101 / 801,
    )
    test_df = make_documents(
        spark, [*make_mixed_toxicity_samples(rng, 400), (-1, benign_text)]
    )
    scores = test_df.select(
        "doc_id", fitted_model.score(), baseline_model.score()
    ).collect()
    assert all(
        score == pytest.approx(expected, abs=0.02 if edits else 1e-4)
        for _, score, expected in scores
    )
    ranked_ids = [doc_id for doc_id, *_ in sorted(scores, key=lambda row: -row[1])]
    assert sorted(ranked_ids[:50]) == list(range(0, 400, 8))


def test_significant_features_are_retained_without_a_cap(spark):
    rng = random.Random(17)
    # Each toxic text contains 3 of the 30 word lists, and no two texts share more than one.
    word_lists = [make_rare_words(rng, 3000).split() for _ in range(30)]
    tokens_by_doc = [
        [word for offset in (0, 1, 3) for word in word_lists[(i + offset) % 30]]
        for i in range(30)
    ]
    toxic_rows = [
        (i, " ".join(rng.sample(tokens, len(tokens))))
        for i, tokens in enumerate(tokens_by_doc)
    ]
    benign_rows = [(i, prose(rng, 20)) for i in range(30, 3000)]
    fitted_model = ToxicityModel.fit(
        make_documents(spark, toxic_rows),
        make_documents(spark, toxic_rows + benign_rows),
        0.01,
    )
    excerpts_df = make_documents(
        spark, [(i, " ".join(tokens[:20])) for i, tokens in enumerate(word_lists)]
    )
    assert (
        len(fitted_model.cues) > 600_000
        and excerpts_df.filter(fitted_model.score() >= 0.7).count() == 30
    )


@pytest.mark.parametrize(
    ("toxic", "unlabelled", "prior"),
    [(0, 3, 0.1), (3, 0, 0.1), (3, 3, 0.0), (3, 3, 0.01)],
)
def test_degenerate_training_data_yields_low_scores(spark, toxic, unlabelled, prior):
    blank_df = make_documents(spark, [(None, None), (1, ""), (1, "")])
    fitted_model = ToxicityModel.fit(
        blank_df.limit(toxic), blank_df.limit(unlabelled), prior
    )
    assert all(
        0 <= score < 0.1
        for score in sorted_column_values(
            blank_df.select(fitted_model.score().alias("score")), "score"
        )
    )


def test_held_out_documents_are_classified_accurately(spark, large_sample_dir):
    scored_df = queries.toxicity_scores(spark, large_sample_dir).filter("held_out")
    labelled_df = scored_df.join(
        read_table(spark, large_sample_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        labelled_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    rows = make_mixed_toxicity_samples(random.Random(15), 500)
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }

    def compute_scores(data_dir, flipped_ids):
        data_dir.mkdir()
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS["documents"]),
            data_dir / "documents.parquet",
        )
        labels = [
            (doc_id, 1, int((doc_id % 8 == 0) != (doc_id in flipped_ids)))
            for doc_id, _ in rows
        ]
        spark.createDataFrame(
            [*labels, (None, 1, 1), (3, 1, None)], TABLE_SCHEMAS["labels"]
        ).write.parquet(f"{data_dir}/labels.parquet")
        return to_records(queries.toxicity_scores(spark, str(data_dir)))

    baseline = compute_scores(tmp_path / "true", ())
    assert {
        row["doc_id"] for row in baseline if row["held_out"]
    } == held_out_ids and 0 < sum(sorted_column_values(baseline, "predicted")) < 100
    assert_same_rows(compute_scores(tmp_path / "flipped", held_out_ids), baseline)


def test_rare_features_are_retained_when_underrepresented_in_sample(spark):
    rng = random.Random(18)
    rare_words = make_rare_words(rng, 20).split()
    rows = make_mixed_toxicity_samples(rng, 4000)
    rows = [
        (i, f"{text} {rare_words[i // 8 % 20]}" if i % 8 == 0 and i < 1920 else text)
        for i, text in rows
    ]
    fitted_model = ToxicityModel.fit(
        make_documents(spark, rows[::8]),
        make_documents(spark, rows),
        1 / 8,
        sample_rows=60,
    )
    test_df = make_documents(
        spark,
        [
            (i, f"{prose(rng, 20)} {word}")
            for i, word in enumerate([*rare_words, "harmless"])
        ],
    )
    assert sorted_column_values(
        test_df.filter(fitted_model.score() >= 0.7), "doc_id"
    ) == list(range(20))
