"""Rules classify the URLs they match, and character n-gram models generalize to the rest. All URLs are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from closequarters.llm import queries
from closequarters.llm.urls import (
    ALLOW,
    BLOCK,
    CharNgramModel,
    UrlRule,
    UrlModel,
    extract_char_ngrams,
    classify_urls,
)
from tests.comparison import sorted_column_values, to_records
from tests.fleet import make_dataframe
from tests.llm.corpus import make_documents, words

# URL -> expected (host, path, matching rule).
URL_PARSE_CASES = {
    "https://A.Example.NET/en/x?q=/de/#f": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/"),
    "http://net/": ("net", "/", "net/"),
    "http://example.net": ("example.net", "", None),
    "http://example.net?next=/en/": ("example.net", "", None),
    "http://example.net:80/en/": ("example.net:80", "/en/", None),
    "http://cabinet/": ("cabinet", "/", None),
    "http://Éx.example.com/de/a\nb#c": (
        "Éx.example.com",
        "/de/a\nb",
        "example.com/de/",
    ),
    "x?://w.org/fr/http://example.net/": (
        "w.org",
        "/fr/http://example.net/",
        "org/fr/",
    ),
    "https://w.org/" + "long/" * 200_000: ("w.org", "/" + "long/" * 200_000, None),
    "example.net/en/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def make_pages(spark, rows):
    return make_documents(spark, rows).withColumnsRenamed(
        {"doc_id": "page_id", "text": "url"}
    )


def make_random_url(rng, domain, is_spam):
    topic = rng.choice(
        ("casino-bonus", "cheap-pills")
        if is_spam
        else ("library/essays", "science/notes")
    )
    return f"https://{words(rng, 1)[0]}.{domain}/{topic}/{rng.randrange(10**4)}"


def test_longest_matching_rule_takes_precedence(spark):
    rows = [*enumerate(URL_PARSE_CASES), (0, next(iter(URL_PARSE_CASES))), (None, None)]
    actual = to_records(classify_urls(make_pages(spark, rows), queries.URL_RULES))
    verdicts = {str(rule): rule.verdict for rule in queries.URL_RULES}
    assert len(actual) == len(rows)
    for row in actual:
        assert (row["host"], row["path"], row["rule"]) == URL_PARSE_CASES[
            dict(rows)[row["page_id"]]
        ]
        assert row["verdict"] == verdicts.get(
            row["rule"], BLOCK if row["block_probability"] > 0.5 else ALLOW
        )


def test_model_generalizes_to_unmatched_urls(spark):
    rng = random.Random(20)
    matched_rows = [
        (-1, make_random_url(rng, ("good.test", "bad.test")[i % 2], i % 2))
        for i in range(600)
    ]
    unmatched_rows = [
        (i, make_random_url(rng, "other.example", i % 2)) for i in range(100)
    ]
    classified_df = classify_urls(
        make_pages(spark, matched_rows + unmatched_rows),
        [UrlRule("good.test", "", ALLOW), UrlRule("bad.test", "", BLOCK)],
    )
    assert sorted_column_values(
        classified_df.filter("rule is null and verdict = 'block'"), "page_id"
    ) == list(range(1, 100, 2))


def test_probabilities_stay_calibrated_when_ngrams_are_pruned(spark):
    rng = random.Random(21)
    rows = [
        (make_random_url(rng, "x.test", i % 2), rng.random() < (0.1, 0.7)[i % 2])
        for i in range(30_000)
    ]
    train_df, test_df = (
        make_dataframe(spark, split_rows, "url string, rejected boolean")
        for split_rows in (rows[:24_000], rows[24_000:])
    )
    scored_df = test_df.select(
        UrlModel.fit(train_df, most_grams=1500).rejection_chance("url"), "rejected"
    )
    predicted, observed = (
        np.array(sorted(scored_df.collect())).reshape(2, -1, 2).mean(axis=1).T
    )
    assert (
        predicted == pytest.approx(observed, abs=0.05)
        and observed[1] > observed[0] + 0.35
    )


def test_exceeding_ngram_memory_limit_does_not_change_probabilities(spark, monkeypatch):
    rng = random.Random(23)
    rows = [
        (make_random_url(rng, "x.test", i % 2), rng.random() < (0.1, 0.7)[i % 2])
        for i in range(600)
    ]
    train_df = make_dataframe(spark, rows[:500], "url string, rejected boolean")
    test_df = make_pages(
        spark, enumerate([*(url for url, _ in rows[400:]), rows[400][0], "", None])
    )
    in_memory_model = UrlModel.fit(train_df)
    join_model = UrlModel.fit(train_df, most_grams=50)
    assert (join_model.slope, join_model.intercept) == pytest.approx(
        (in_memory_model.slope, in_memory_model.intercept)
    )

    monkeypatch.setattr("closequarters.llm.urls.SLICE_BYTES", 1000)
    expected = dict(
        test_df.select("page_id", in_memory_model.rejection_chance("url")).collect()
    )
    actual = (
        join_model.with_rejection_chance(test_df, "chance")
        .select("page_id", "chance")
        .collect()
    )
    assert len(actual) == len(expected) and dict(actual) == pytest.approx(
        expected, abs=1e-12
    )


def test_next_character_probabilities_sum_to_one():
    ngrams, _ = extract_char_ngrams(
        pa.array(["http://abc.test/abd", "http://abc.test/x", None])
    )
    model = CharNgramModel(*np.unique(ngrams, return_counts=True))
    for contexts in ngrams.T >> 8 << 8:
        assert model.probabilities(
            contexts[:, None] + np.arange(256)
        ).sum() == pytest.approx(1)


@pytest.mark.parametrize("rules", [[], [UrlRule("net", "/", BLOCK)]])
def test_unmatched_urls_are_allowed_without_examples_of_both_classes(spark, rules):
    classified_df = classify_urls(
        make_pages(spark, [(1, "http://a.org/"), (2, "http://a.net/")]), rules
    )
    assert classified_df.filter("page_id = 1").select(
        "verdict", "block_probability"
    ).collect() == [(ALLOW, 0.0)]


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(make_pages(spark, []), queries.URL_RULES).isEmpty()


def test_model_mostly_agrees_with_rules_on_sample(spark, large_sample_dir):
    matched_rows = to_records(
        queries.url_verdicts(spark, large_sample_dir).filter("rule is not null")
    )
    assert (
        sum(
            (row["block_probability"] > 0.5) == (row["verdict"] == BLOCK)
            for row in matched_rows
        )
        > 0.95 * len(matched_rows)
        > 100
    )
