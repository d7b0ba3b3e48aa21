"""Repeated passage removal matches a brute-force reference that indexes every window."""

import random

import numpy as np
import pytest

from closequarters.llm import queries
from closequarters.llm.definitions import REPEATED_PASSAGES_SQL
from closequarters.llm.repeated_passages import (
    estimated_repeated,
    remove_repeated_passages,
)
from tests.comparison import assert_same_rows, to_records
from tests.llm.corpus import (
    run_documents_sql,
    make_documents,
    make_edge_case_rows,
    split,
    words,
)


def brute_force_trim_passages(rows, width):
    ranks = [2**63 - 1 if doc_id is None else doc_id for doc_id, _ in rows]
    tokenized_texts = [split(text) for _, text in rows]
    windows = [
        [tuple(tokens[pos : pos + width]) for pos in range(len(tokens) - width + 1)]
        for tokens in tokenized_texts
    ]
    min_ranks = {}
    for rank, doc_windows in zip(ranks, windows):
        min_ranks.update(
            (window, min(rank, min_ranks.get(window, rank))) for window in doc_windows
        )
    for (doc_id, _), rank, tokens, doc_windows in zip(
        rows, ranks, tokenized_texts, windows
    ):
        removed = {
            pos + offset
            for pos, window in enumerate(doc_windows)
            if min_ranks[window] < rank
            for offset in range(width)
        }
        kept_text = b" ".join(
            word for pos, word in enumerate(tokens) if pos not in removed
        ).decode()
        counts = {"n_words": len(tokens), "n_removed": len(removed)}
        yield {
            "doc_id": doc_id,
            **counts,
            "kept_text": kept_text,
            "at": sorted(removed),
        }


@pytest.mark.parametrize("width", [13, 1])
def test_removal_matches_brute_force(spark, width):
    rng = random.Random(6)
    passage = words(rng, 60)
    repeated_phrase = " ".join(words(rng, 15))
    rows = [
        *make_edge_case_rows(),
        (50, f"{repeated_phrase} {repeated_phrase}\n{repeated_phrase}"),
    ]
    for doc_id in rng.sample(range(100, 1000), 200):
        start = rng.randrange(60)
        excerpt = passage[start : start + rng.choice((12, 13, 14, 40))]
        rows.append(
            (
                doc_id,
                "\n ".join(
                    [*words(rng, rng.randrange(3)), *excerpt, *words(rng, 20), *excerpt]
                ),
            )
        )
    actual = to_records(
        remove_repeated_passages(
            make_documents(spark, rows), width, block_bytes=100_000
        )
    )
    for row in actual:
        row["at"] = [
            pos
            for span in row.pop("removed_spans")
            for pos in range(span["start"], span["stop"])
        ]
    assert_same_rows(actual, brute_force_trim_passages(rows, width))


def test_query_matches_sql_definition(spark, sample_dir):
    assert_same_rows(
        queries.repeated_passages(spark, sample_dir),
        run_documents_sql(REPEATED_PASSAGES_SQL, sample_dir),
    )


def test_handles_empty_table_and_texts_shorter_than_window(spark):
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()
    result_df = remove_repeated_passages(
        make_documents(spark, [(1, None), (2, "too  short")])
    )
    assert sorted(result_df.collect()) == [
        (1, 0, 0, "", []),
        (2, 2, 0, "too short", []),
    ]


def test_texts_are_shuffled_once(spark):
    trimmed_df = remove_repeated_passages(make_documents(spark, [(1, "a"), (2, "b")]))
    trimmed_df.collect()
    final_plan = (
        trimmed_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("LocalTableScan") == 1


def test_sketch_has_no_false_negatives_and_few_false_positives():
    hashes = (
        np.random.default_rng(7).choice(2**31, 100_000, replace=False).astype(np.uint32)
        << 1
    )
    cross_block_repeats = hashes[:1000]
    within_block_repeats = hashes[1000:2000] | 1
    is_candidate = estimated_repeated(
        np.concatenate(
            [
                cross_block_repeats,
                within_block_repeats,
                cross_block_repeats,
                hashes[2000:],
            ]
        )
    )
    assert is_candidate[:3000].all() and is_candidate[3000:].mean() < 0.02
