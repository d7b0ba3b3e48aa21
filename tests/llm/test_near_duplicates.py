"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from closequarters.llm import queries
from closequarters.llm.definitions import NEAR_DUPLICATES_SQL
from closequarters.llm.linking import find_spanning_links
from closequarters.llm.near_duplicates import (
    TILE_WEIGHT,
    MultiIndex,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from closequarters.operators.components import with_connected_component
from tests.comparison import assert_same_rows, sorted_column_values, to_records
from tests.llm.corpus import (
    run_documents_sql,
    make_documents,
    apply_random_edits,
    make_edge_case_rows,
    prose,
    split,
    words,
)


def brute_force_duplicate_groups(rows, percent):
    tokenized = [split(text, lower_case=True) for _, text in rows]
    shingle_sets = [
        (
            {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
            if tokens
            else set()
        )
        for tokens in tokenized
    ]
    groups = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = groups[left] | groups[right]
            groups = [
                merged if i in merged else group for i, group in enumerate(groups)
            ]
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        min_id = min(
            (rows[i][0] for i in group if rows[i][0] is not None), default=None
        )
        yield {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": min_id,
            "kept": doc_id == min_id,
        }


def make_borderline_texts():
    """Build edited variants, a transitive chain with disjoint ends, and pairs at and just below 0.85 Jaccard."""
    rng = random.Random(2)
    base = prose(rng, 150)
    chain_words = words(rng, 400)
    at_threshold = [f"w{i}" for i in range(104)]
    variants = [apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(150)]
    chain_texts = [
        " ".join(chain_words[start : start + 150]) for start in range(0, 250, 10)
    ]
    below_threshold = [f"u{word}" for word in at_threshold]
    return [
        *variants,
        *chain_texts,
        *map(
            " ".join,
            (at_threshold, at_threshold[:89], below_threshold, below_threshold[:88]),
        ),
        "a b c",
        "A  b\nc",
        "a b c d",
    ]


@pytest.mark.parametrize(("percent", "tile_weight"), [(85, 40_000), (80, TILE_WEIGHT)])
def test_groups_match_brute_force(spark, percent, tile_weight):
    texts = make_borderline_texts()
    rows = [
        *make_edge_case_rows(),
        *zip(random.Random(3).sample(range(100, 1000), len(texts)), texts),
    ]
    actual = find_near_duplicate_groups(
        make_documents(spark, rows), percent / 100, tile_weight=tile_weight
    ).drop("row_key")
    assert_same_rows(actual, brute_force_duplicate_groups(rows, percent))


def test_query_matches_sql_definition(spark, sample_dir):
    expected = run_documents_sql(NEAR_DUPLICATES_SQL, sample_dir)
    assert sorted_column_values(expected, "kept").count(False) > 50
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)


def test_keeps_one_row_per_group_with_all_columns(spark):
    text = prose(random.Random(4), 200)
    docs = make_documents(
        spark,
        [(3, text), *[(2, f"{text} more")] * 2, (2, text), (None, "alone"), (5, None)],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted_column_values(deduplicated, "doc_id") == [None, 2, 5]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "index", [MultiIndex.for_similarity(0.85), MultiIndex(5, 6, 2), MultiIndex(9, 4, 0)]
)
def test_signatures_within_radius_always_share_a_key(index):
    rng = np.random.default_rng(5)
    signatures = rng.integers(2**16, size=(500, index.symbols), dtype=np.uint16)
    # In the worst case, every chunk but one exceeds the per-chunk error limit by exactly one.
    worst_case = np.tile(
        np.arange(index.chunk_symbols) <= index.chunk_errors, (500, index.chunks, 1)
    )
    errors = rng.permuted(worst_case, axis=2).reshape(500, -1)
    assert not (index.keys(signatures) == index.keys(signatures ^ errors)).any()
    errors[np.arange(500), [rng.choice(np.flatnonzero(row)) for row in errors]] = False
    assert (errors.sum(axis=1) == index.radius).all()
    assert (index.keys(signatures) == index.keys(signatures ^ errors)).any(axis=1).all()


def test_skewed_group_is_linked_with_linear_comparisons_across_tasks(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def make_nonzero_node_matcher(rows):
        nodes = rows["node"].to_numpy()
        return lambda left, right: comparisons.add(len(left)) or (nodes[left] > 0) & (
            nodes[right] > 0
        )

    members = spark.range(20_000).selectExpr("7L as group", "id as node", "1 as weight")
    links = to_records(
        find_spanning_links(members, make_nonzero_node_matcher, 400).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert comparisons.value < 5 * 20_000
    assert max(Counter(sorted_column_values(links, "task")).values()) < 20_000 / 2
    edges = spark.createDataFrame(
        [(link["node"], link["root"]) for link in links], "one bigint, other bigint"
    )
    assert sorted_column_values(
        with_connected_component(members, "node", edges).groupBy("component").count(),
        "count",
    ) == [1, 19_999]
