"""Tests for benchmark decontamination against a brute-force comparison of every window with every item."""

import random
import re
from collections import Counter

import pytest

from closequarters.llm import queries
from closequarters.llm.decontamination import (
    HammingBlocks,
    PackedCounters,
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
    hamming_join,
)
from closequarters.llm.documents import read_table
from tests.comparison import (
    assert_same_rows,
    sorted_column_values,
    group_rows,
    to_records,
)
from tests.fleet import make_dataframe
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    make_edge_case_rows,
    prose,
    uses_python_udf,
)


def items(spark, rows):
    return make_documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def get_shingles(text):
    tokens = re.findall(r"[^\W_]+", text.lower())
    return [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]


def expected_max_similarities(rows, benchmark):
    item_freq = Counter(
        shingle for _, text in benchmark for shingle in set(get_shingles(text))
    )

    def sum_weights(counts):
        return sum(
            count * max(5 - max(item_freq[shingle], 1).bit_length(), 1)
            for shingle, count in counts.items()
        )

    for doc_id, text in rows:
        doc_shingles = get_shingles(text)
        for item_id, item in (
            (item_id, Counter(get_shingles(item_text)))
            for item_id, item_text in benchmark
        ):
            if item.keys() & doc_shingles:
                windows = (
                    Counter(doc_shingles[i : i + item.total()])
                    for i in range(len(doc_shingles))
                )
                yield (doc_id, item_id), max(
                    2
                    * sum_weights(window & item)
                    / (sum_weights(window) + sum_weights(item))
                    for window in windows
                )


@pytest.mark.parametrize(
    "blocks",
    [HammingBlocks(), HammingBlocks(4, 1), HammingBlocks(7, 0), HammingBlocks(9, 2)],
)
def test_hamming_join_returns_exactly_the_pairs_within_radius(spark, blocks):
    rng = random.Random(18)
    indexed = [(item, item % 2, rng.getrandbits(64)) for item in range(20)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), blocks.radius + i % 3 - 1))
        for i in range(900)
    ]
    probes = [
        (i, rng.randrange(2), indexed[i % 20][2] ^ mask)
        for i, mask in enumerate(flip_masks)
    ]

    def make_fingerprint_df(rows, id_column):
        schema = f"{id_column} bigint, size bigint, fingerprint bigint"
        return make_dataframe(
            spark, [(*row, bits - 2**63) for *row, bits in rows], schema
        )

    actual = (
        hamming_join(
            make_fingerprint_df(probes, "probe"),
            make_fingerprint_df(indexed, "item"),
            blocks,
        )
        .select("probe", "item")
        .collect()
    )
    assert sorted(actual) == [
        (probe, item)
        for probe, probe_size, probe_bits in probes
        for item, item_size, item_bits in indexed
        if probe_size == item_size
        and (probe_bits ^ item_bits).bit_count() <= blocks.radius
    ]


@pytest.mark.parametrize("size", [2, 4095, 20_000])
def test_packed_counters_match_reference_simhash(spark, size):
    rng = random.Random(size)
    rows = [
        (rng.getrandbits(64) - 2**63 | 1 << 48, rng.choice((1, 4, 4, 4)))
        for _ in range(size)
    ]
    counters = PackedCounters(size)
    sums = [f"sum({term})" for term in counters.terms("hash", "weight").values()]
    fingerprint_expr = counters.fingerprint(sums, "sum(weight)")
    (actual,) = (
        make_dataframe(spark, rows, "hash bigint, weight bigint")
        .selectExpr(fingerprint_expr)
        .first()
    )
    bit_sums = [
        sum(weight if hash_value >> bit & 1 else -weight for hash_value, weight in rows)
        for bit in range(64)
    ]
    assert [actual >> bit & 1 for bit in range(64)] == [
        bit_sum > 0 for bit_sum in bit_sums
    ]


def test_benchmark_matches_agree_with_brute_force(spark):
    rng = random.Random(19)
    template = prose(rng, 9)
    benchmark = [
        (i, f"{template if i < 4 else ''} {prose(rng, 12 + 9 * i)}") for i in range(8)
    ]
    benchmark.append((8, "tick tock " * 12))
    rows = [(i, f"{prose(rng, 30)} {template} {prose(rng, 30)}") for i in range(-5, 0)]
    for i in range(120):
        quoted = apply_random_edits(rng, benchmark[i % 9][1], i % 4)
        quoted = quoted.upper().replace(" ", " ** ") if i % 5 == 0 else quoted
        prefix = prose(rng, rng.choice((0, 7, 150)))
        suffix = prose(rng, rng.choice((0, 90)))
        rows.append((i, f"{prefix} {quoted} {suffix}"))
    rows.append((200, benchmark[7][1].rsplit(maxsplit=3)[0]))

    max_similarities = dict(expected_max_similarities(rows, benchmark))
    matches = group_rows(
        find_benchmark_matches(make_documents(spark, rows), items(spark, benchmark)),
        "doc_id",
        "item_id",
    )
    assert {
        pair for pair, similarity in max_similarities.items() if similarity >= 0.9
    } <= matches.keys()
    assert (
        len(matches)
        == sum(similarity >= 0.8 for similarity in max_similarities.values())
        > 50
    )
    for (doc_id, item_id), (match,) in matches.items():
        assert 0.8 <= match["similarity"] <= max_similarities[doc_id, item_id] + 1e-12
        if max_similarities[doc_id, item_id] == 1:
            window = get_shingles(dict(rows)[doc_id])[match["first_word"] :][
                : match["n_words"] - 4
            ]
            assert Counter(window) == Counter(get_shingles(benchmark[item_id][1]))


def test_finds_all_matches_near_similarity_threshold(spark):
    rng = random.Random(22)
    template = prose(rng, 64)
    # The template's shingles have the lowest weight, and the edit affects those with the highest.
    benchmark = [
        (i, f"{template} {prose(rng, 11)}" if i % 3 == 0 else prose(rng, 29))
        for i in range(150)
    ]
    rows = [
        (i, " ".join([*text.split()[:-6], "changed", *text.split()[-5:]]))
        for i, text in benchmark
    ]
    matches = to_records(
        find_benchmark_matches(
            make_documents(spark, rows), items(spark, benchmark)
        ).filter("doc_id = item_id")
    )
    assert len(matches) == 150 and all(
        0.8 <= match["similarity"] < 0.82 for match in matches
    )


def test_handles_edge_case_documents_and_items(spark):
    rows = make_edge_case_rows()
    long_item = " ".join(dict(rows)[7].split()[-500:])
    benchmark = [
        (1, dict(rows)[9]),
        (1, dict(rows)[9]),
        (None, dict(rows)[-12]),
        (2, None),
        (3, "one"),
        (4, long_item),
    ]
    flags = to_records(
        flag_contaminated(make_documents(spark, rows), items(spark, benchmark))
    )
    assert len(flags) == len(rows)
    actual = Counter(
        tuple(row.values()) for row in flags if row["contaminated"] or row["n_items"]
    )
    expected_pairs = [
        (7, 4),
        (8, 4),
        (9, 1),
        (9, 1),
        (10, 1),
        (None, None),
        (-12, None),
    ]
    assert actual == Counter(
        (doc_id, True, 1, item_id, 1.0) for doc_id, item_id in expected_pairs
    )


def test_empty_tables(spark):
    docs = make_documents(spark, [(1, "a b c d e f"), (None, None)])
    assert_same_rows(drop_contaminated(docs, items(spark, [])), docs)
    assert flag_contaminated(
        docs.limit(0), items(spark, [(1, "a b c d e f")])
    ).isEmpty()


def test_query_flags_all_verbatim_matches_and_no_clean_documents(spark, sample_dir):
    result = queries.benchmark_contamination(spark, sample_dir)
    assert not uses_python_udf(result)
    flagged_ids = set(sorted_column_values(result.filter("contaminated"), "doc_id"))
    benchmark = [
        (row.text, set(get_shingles(row.text)))
        for row in read_table(spark, sample_dir, "benchmark").collect()
    ]
    assert len(flagged_ids) > 10
    for row in read_table(spark, sample_dir, "documents").collect():
        doc_shingles = set(get_shingles(row.text))
        if any(text in row.text for text, _ in benchmark):
            assert row.doc_id in flagged_ids
        elif all(
            len(doc_shingles & item_shingles) < len(item_shingles) / 2
            for _, item_shingles in benchmark
        ):
            assert row.doc_id not in flagged_ids
