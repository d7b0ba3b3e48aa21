"""Near-duplicate detection with b-bit MinHash (Li and König, 2010) and multi-index hashing (Norouzi et al., 2012).

A signature holds the low 16 bits of each of about a hundred MinHash values, and is split into chunks. By the
pigeonhole principle, two signatures that differ in fewer than ``chunks * (chunk_errors + 1)`` symbols have
a chunk with at most ``chunk_errors`` mismatches. The index has a key for every combination of mismatch
positions in a chunk, so every such pair shares a bucket.

1. Documents with identical shingle sets are deduplicated into one node.
2. Nodes that share a key and are within the Hamming radius are linked into candidate groups.
3. Within each candidate group, such pairs are verified on their full shingle sets and linked into components.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, partial
from itertools import combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closequarters.llm.batches import (
    Columns,
    binaries_as_rows,
    sizes_to_offsets,
    map_slices,
    rows_as_binaries,
    find_run_offsets,
)
from closequarters.llm.census import Blocks
from closequarters.llm.documents import (
    ROW_KEY_SCHEMA,
    select_key_and_text,
    select_one_row_per_key,
)
from closequarters.llm.linking import find_spanning_links
from closequarters.llm.words import (
    GOLDEN,
    TokenizedTexts,
    mix64,
    generate_hash_multipliers,
)
from closequarters.operators.components import with_connected_component
from closequarters.sources.workspace import stage, stage_with_ids

MAX_SIGNATURE_LENGTH = 160
PARITY_BITS = 1024
KEYS_PER_BLOCK = 1 << 20
# Base weight of a tile member, added to its text size so that the tile weight bounds both memory and pair count.
MEMBER_WEIGHT = 1 << 10
TILE_WEIGHT = 1 << 20
# A block's partial aggregate for a bucket: a hash of its members, with the lowest bit set if there are several.
BUCKET_PART_DTYPE = np.dtype([("key", "<u8"), ("members", "<u8")])
SKETCH_SCHEMA = f"{ROW_KEY_SCHEMA}, n_shingles bigint, set_high bigint, set_low bigint, signature binary, parity binary"
SET_DIGEST_COLUMNS = ["set_high", "set_low"]


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing parameters: how signatures are chunked and how many mismatches a chunk may have."""

    chunks: int
    chunk_symbols: int
    chunk_errors: int = 1

    @classmethod
    def for_similarity(
        cls, similarity: float, max_miss_rate: float = 1e-6
    ) -> "MultiIndex":
        """Return the most selective index whose false negative rate at ``similarity`` is at most ``max_miss_rate``."""
        for chunk_symbols in range(8, 1, -1):
            for chunks in range(1, MAX_SIGNATURE_LENGTH // chunk_symbols + 1):
                if (index := cls(chunks, chunk_symbols)).miss_chance(
                    similarity
                ) <= max_miss_rate:
                    return index
        raise ValueError(
            f"A similarity of {similarity} is too low for signatures of {MAX_SIGNATURE_LENGTH} symbols."
        )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_chance(self, similarity: float) -> float:
        return sum(
            comb(self.symbols, errors)
            * (1 - similarity) ** errors
            * similarity ** (self.symbols - errors)
            for errors in range(self.radius + 1, self.symbols + 1)
        )

    def key_places(self) -> np.ndarray:
        """Return the signature positions that must match, for each chunk and combination of allowed mismatches."""
        match_positions = list(
            combinations(
                range(self.chunk_symbols), self.chunk_symbols - self.chunk_errors
            )
        )
        return np.concatenate(
            [
                np.array(match_positions) + chunk * self.chunk_symbols
                for chunk in range(self.chunks)
            ]
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of 64-bit bucket keys per signature."""
        positions = self.key_places()
        keys = generate_hash_multipliers(len(positions))
        for column in positions.T:
            keys = keys * GOLDEN + signatures[:, column]
        return mix64(keys)


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Group documents into connected components of pairs with a Jaccard similarity of at least ``similarity``.

    A document's shingles are its distinct ASCII-lowercased n-grams of ``shingle_words`` words; a shorter document
    is a single shingle. Every link is verified on the full shingle sets, and a true match falls outside the
    Hamming radius less than once in a million. Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the group's smallest ID), ``kept`` (whether ``doc_id`` equals it) and ``row_key``.

    A text that is null or has no words has no shingles and is never linked. Each row is matched on its own
    text, so duplicate rows get the same result. ``component_id`` is null only if every ID in the group is
    null. ``tile_weight`` limits how much a task compares at once and does not affect the result.
    """
    return _group_documents(docs, similarity, shingle_words, tile_weight).drop(
        "component"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep one full row, the one with the smallest ID, per group from ``find_near_duplicate_groups``."""
    representatives = _group_documents(
        docs, similarity, shingle_words, TILE_WEIGHT
    ).filter("kept")
    return select_one_row_per_key(
        docs,
        representatives.groupBy("component").agg(F.min("row_key").alias("row_key")),
    )


def _group_documents(
    docs: DataFrame, similarity: float, shingle_words: int, tile_weight: int
) -> DataFrame:
    index = MultiIndex.for_similarity(similarity)
    threshold = Fraction(similarity).limit_denominator(10**6)
    texts = select_key_and_text(docs)
    sketch_slice = partial(
        _compute_sketches, shingle_words=shingle_words, symbols=index.symbols
    )
    sketches = stage_with_ids(map_slices(texts, sketch_slice, SKETCH_SCHEMA), "row")
    distinct_sets = stage(
        sketches.filter("n_shingles > 0")
        .groupBy(SET_DIGEST_COLUMNS)
        .agg(F.min("row").alias("node"))
    )
    nodes = sketches.select(
        F.col("row").alias("node"), "row_key", "n_shingles", "signature", "parity"
    )

    buckets = _find_shared_buckets(
        nodes.join(distinct_sets, "node", "left_semi"), distinct_sets.count(), index
    )
    bucket_members = stage(
        buckets.join(nodes.drop("row_key"), "node").withColumn(
            "weight", F.lit(MEMBER_WEIGHT)
        )
    )
    candidate_links = find_spanning_links(
        bucket_members, partial(_may_be_similar, index, threshold), tile_weight
    )

    candidates = (
        _assign_components(candidate_links)
        .withColumnRenamed("component", "group")
        .join(nodes, "node")
    )
    candidates_with_text = candidates.join(texts, "row_key").withColumn(
        "weight", F.octet_length("text") + MEMBER_WEIGHT
    )
    verified_links = find_spanning_links(
        stage(candidates_with_text),
        partial(_are_similar, index, threshold, shingle_words),
        tile_weight,
    )

    doc_nodes = sketches.select(
        "row", "row_key", "row_key.doc_id", "n_shingles", *SET_DIGEST_COLUMNS
    ).join(distinct_sets, SET_DIGEST_COLUMNS, "left")
    doc_nodes = doc_nodes.select(
        "row_key", "doc_id", "n_shingles", F.coalesce("node", "row").alias("node")
    )
    doc_nodes = stage(with_connected_component(doc_nodes, "node", verified_links))
    component_ids = stage(
        doc_nodes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return doc_nodes.join(component_ids, "component").select(
        "doc_id",
        "n_shingles",
        "component_id",
        is_representative,
        "row_key",
        "component",
    )


def _compute_sketches(
    rows: pa.RecordBatch, shingle_words: int, symbols: int
) -> Columns:
    """Compute each shingle set's size, 128-bit digest, MinHash signature and count parity per hash bin."""
    shingles, sizes = _distinct_shingles(
        TokenizedTexts(rows["text"], lower_case=True), shingle_words
    )
    has_shingles = sizes > 0
    starts = sizes_to_offsets(sizes)[:-1][has_shingles]
    digests = np.zeros((2, len(rows)), np.uint64)
    digests[:, has_shingles] = [
        np.add.reduceat(shingles, starts),
        np.add.reduceat(mix64(shingles), starts),
    ]

    hashes32 = (shingles >> 32).astype(np.uint32)
    min_hashes = [
        np.minimum.reduceat(hashes32 * multiplier, starts)
        for multiplier in generate_hash_multipliers(symbols).astype(np.uint32)
    ]
    signatures = np.zeros((len(rows), symbols), np.uint16)
    signatures[has_shingles] = np.transpose(min_hashes).astype(np.uint16)

    bins = np.repeat(np.arange(len(rows)) * PARITY_BITS, sizes) + (
        shingles % PARITY_BITS
    ).view(np.int64)
    parity = np.packbits(
        np.bincount(bins, minlength=len(rows) * PARITY_BITS).astype(np.uint8) & 1
    )
    binary_columns = map(rows_as_binaries, (signatures, parity.reshape(len(rows), -1)))
    return rows["row_key"], sizes, *digests.view(np.int64), *binary_columns


def _distinct_shingles(
    tokenized: TokenizedTexts, width: int
) -> tuple[np.ndarray, np.ndarray]:
    is_shingle_start = tokenized.remaining >= np.repeat(
        np.minimum(tokenized.counts, width), tokenized.counts
    )
    shingles = tokenized.run_hashes(width)[is_shingle_start]
    doc_indices = tokenized.owners[is_shingle_start]
    for start, stop in pairwise(find_run_offsets(doc_indices).tolist()):
        shingles[start:stop].sort()
    distinct_indices = find_run_offsets(shingles, doc_indices)[:-1]
    return shingles[distinct_indices], np.bincount(
        doc_indices[distinct_indices], minlength=len(tokenized.counts)
    )


def _find_shared_buckets(
    nodes: DataFrame, node_count: int, index: MultiIndex
) -> DataFrame:
    """Return ``group`` and ``node`` for keys shared by multiple nodes. Keys with the same nodes form one group."""

    def group_nodes_by_key(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = index.keys(binaries_as_rows(rows["signature"], np.uint16, index.symbols))
        order = np.argsort(keys, axis=None)
        sorted_keys = keys.reshape(-1)[order]
        offsets = find_run_offsets(sorted_keys)
        return (
            sorted_keys[offsets[:-1]],
            offsets,
            rows["node"].to_numpy()[order // keys.shape[1]],
        )

    def compute_bucket_parts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys, offsets, node_ids = group_nodes_by_key(rows)
        member_hashes = np.add.reduceat(
            mix64(node_ids.view(np.uint64) + GOLDEN) << 1, offsets[:-1]
        ) | (np.diff(offsets) > 1)
        return keys, np.rec.fromarrays([keys, member_hashes], BUCKET_PART_DTYPE)

    def assign_groups(rows: pa.Table, group_ids: np.ndarray) -> Columns:
        _, offsets, node_ids = group_nodes_by_key(rows)
        groups = np.repeat(group_ids.view(np.int64), np.diff(offsets))
        return groups[groups != 0], node_ids[groups != 0]

    blocks = Blocks(
        nodes.select("node", "signature"),
        node_count * len(index.key_places()),
        KEYS_PER_BLOCK,
    )
    group_ids = blocks.ask(
        compute_bucket_parts, BUCKET_PART_DTYPE, _hash_bucket_members
    )
    return blocks.apply(
        assign_groups, "group bigint, node bigint", [group_ids]
    ).distinct()


def _hash_bucket_members(parts: np.ndarray) -> np.ndarray:
    """Return a hash of all the bucket's members for each partial aggregate, or 0 for a single-member bucket."""
    order = np.argsort(parts["key"])
    offsets = find_run_offsets(parts["key"][order])
    part_counts = np.diff(offsets)
    member_hashes = np.add.reduceat(parts["members"][order], offsets[:-1])
    group_ids = np.empty(len(parts), np.uint64)
    group_ids[order] = np.repeat(
        np.where((part_counts > 1) | (member_hashes & 1 == 1), member_hashes | 1, 0),
        part_counts,
    )
    return group_ids


def _assign_components(links: DataFrame) -> DataFrame:
    links = stage(links.distinct())
    return with_connected_component(
        links.select(F.explode(F.array("node", "root")).alias("node")).distinct(),
        "node",
        links,
    )


def _may_be_similar(
    index: MultiIndex, threshold: Fraction, rows: pa.Table
) -> Callable[..., np.ndarray]:
    """Build a predicate for pairs that are within the Hamming radius and could reach the Jaccard threshold.

    The size difference and the number of differing parity bits are both lower bounds on the symmetric difference.
    """
    signatures = binaries_as_rows(rows["signature"], np.uint16, index.symbols)
    parity = binaries_as_rows(rows["parity"], np.uint64, PARITY_BITS // 64)
    sizes = rows["n_shingles"].to_numpy()
    max_diff_ratio = (1 - threshold) / (1 + threshold)

    def predicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        parity_distance = np.bitwise_count(parity[left] ^ parity[right]).sum(
            axis=1, dtype=np.int64
        )
        min_diff = np.maximum(parity_distance, np.abs(sizes[left] - sizes[right]))
        mask = (
            min_diff * max_diff_ratio.denominator
            <= (sizes[left] + sizes[right]) * max_diff_ratio.numerator
        )
        mask[mask] = (signatures[left[mask]] != signatures[right[mask]]).sum(
            axis=1
        ) <= index.radius
        return mask

    return predicate


def _are_similar(
    index: MultiIndex, threshold: Fraction, width: int, rows: pa.Table
) -> Callable[..., np.ndarray]:
    may_be_similar = _may_be_similar(index, threshold, rows)
    texts = rows["text"].cast(pa.binary())

    @cache
    def get_shingles(row_index: int) -> frozenset[bytes]:
        words = texts[row_index].as_py().lower().split()
        return frozenset(
            map(
                b" ".join,
                zip(*(words[offset:] for offset in range(min(width, len(words))))),
            )
        )

    def is_similar(left_row: int, right_row: int) -> bool:
        intersection_size = len(get_shingles(left_row) & get_shingles(right_row))
        return intersection_size >= threshold * (
            len(get_shingles(left_row))
            + len(get_shingles(right_row))
            - intersection_size
        )

    def predicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mask = may_be_similar(left, right)
        mask[mask] = list(map(is_similar, left[mask].tolist(), right[mask].tolist()))
        return mask

    return predicate
