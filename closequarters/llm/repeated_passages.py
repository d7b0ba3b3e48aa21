"""Substring deduplication: keep each passage only in the first document that contains it.

Most word windows occur only once, and a count-min sketch (Cormode and Muthukrishnan, 2005) filters these
out at a cost of four bytes per window. The sketch width scales with the corpus, so it never saturates, and
the sketch stays sharded, so nothing is broadcast:

1. Each block of documents builds a sparse sketch of its windows. The shards sum these sketches and report
   back the candidates: windows with an estimated count of at least two. Counts are never underestimated.
2. Only the candidates are grouped by 128-bit fingerprint to find the first document containing each.
3. Each block removes the words covered by occurrences in later documents.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from closequarters.llm.batches import (
    Columns,
    to_binary_array,
    sizes_to_offsets,
    find_run_offsets,
)
from closequarters.llm.census import Blocks
from closequarters.llm.documents import select_id_and_text, total_text_bytes
from closequarters.llm.words import TokenizedTexts, mix64, generate_hash_multipliers

SKETCH_DEPTH = 3
COUNTERS_PER_WINDOW = 4
# A sketch update packs 31 hash bits that select a window's counters and a flag bit to increment by two instead of one.
SKETCH_UPDATE_DTYPE = np.dtype("<u4")
OCCURRENCE_DTYPE = np.dtype([("high", "<u8"), ("low", "<u8"), ("doc_id", "<i8")])
MAX_DOC_ID = np.iinfo(np.int64).max
RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, kept_text string, "
    "removed_spans array<struct<start: bigint, stop: bigint>>"
)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 13, block_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every word covered by a word window that also occurs in a document with a smaller id.

    Text is split on ASCII whitespace without normalization, and windows are matched on the original input.
    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the remaining words,
    joined by spaces) and ``removed_spans`` (zero-based word index ranges, ``stop`` exclusive).

    Null, empty and short texts have no windows, so nothing is removed. Rows with the same id are not
    deduplicated against each other, so duplicate rows get identical results. Null ids sort last.
    ``block_bytes`` controls how much text a task holds in memory at once and does not affect the result.
    """
    blocks = Blocks(select_id_and_text(docs), total_text_bytes(docs), block_bytes)
    candidate_flags = blocks.ask(
        lambda rows: _Windows(rows, window_words).sketch(),
        SKETCH_UPDATE_DTYPE,
        estimated_repeated,
    )
    earlier_doc_flags = blocks.ask(
        lambda rows, is_candidate: _Windows(rows, window_words).first_occurrences(
            is_candidate
        ),
        OCCURRENCE_DTYPE,
        _has_earlier_document,
        [candidate_flags],
    )
    return blocks.apply(
        lambda rows, *flags: _Windows(rows, window_words).trimmed(*flags),
        RESULT_SCHEMA,
        [candidate_flags, earlier_doc_flags],
    )


def estimated_repeated(updates: np.ndarray) -> np.ndarray:
    """Merge sparse updates into a count-min sketch and flag those whose estimated count exceeds one."""
    hashes = mix64((updates >> 1).astype(np.uint64))
    increments = (updates & 1) + 1
    width_bits = (len(updates) * COUNTERS_PER_WINDOW).bit_length()
    is_repeated = np.ones(len(updates), bool)
    for multiplier in generate_hash_multipliers(SKETCH_DEPTH):
        buckets = (hashes * multiplier >> (64 - width_bits)).view(np.int64)
        counters = np.zeros(1 << width_bits, np.uint32)
        np.add.at(counters, buckets, increments)
        is_repeated &= (counters > 1)[buckets]
    return is_repeated


def _has_earlier_document(occurrences: np.ndarray) -> np.ndarray:
    order = np.lexsort((occurrences["low"], occurrences["high"]))
    run_offsets = find_run_offsets(
        occurrences["high"][order], occurrences["low"][order]
    )
    doc_ids = occurrences["doc_id"][order]
    has_earlier_doc = np.empty(len(order), bool)
    has_earlier_doc[order] = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, run_offsets[:-1]), np.diff(run_offsets)
    )
    return has_earlier_doc


class _Windows:
    """The sliding word windows of one block, sorted and grouped by fingerprint."""

    def __init__(self, rows: pa.Table, width: int) -> None:
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.width = width
        self.words = words = TokenizedTexts(self.rows["text"], lower_case=False)
        valid_starts = np.flatnonzero(words.remaining >= width)
        high = words.run_hashes(width)
        self.starts = valid_starts[np.argsort(high[valid_starts])]
        high = high[self.starts]
        low = words.run_hashes(width, mix64(words.hashes))[self.starts]
        run_offsets = find_run_offsets(high, low)
        self.doc_ids = np.repeat(
            self.rows["doc_id"].fill_null(MAX_DOC_ID).to_numpy(), words.counts
        )[self.starts]
        # The arrays below have one entry per distinct window.
        self.runs = run_offsets[:-1]
        self.run_sizes = np.diff(run_offsets)
        self.high, self.low = high[self.runs], low[self.runs]
        self.first_ids = np.minimum.reduceat(self.doc_ids, self.runs)

    def sketch(self) -> tuple[np.ndarray, np.ndarray]:
        """Return shard keys and sketch updates holding each window's document frequency, capped at two."""
        in_multiple_docs = np.maximum.reduceat(self.doc_ids, self.runs) > self.first_ids
        return self.high, self.low.astype(SKETCH_UPDATE_DTYPE) << 1 | in_multiple_docs

    def first_occurrences(
        self, is_candidate: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        candidate_indices = np.flatnonzero(is_candidate)
        fields = [
            self.high[candidate_indices],
            self.low[candidate_indices],
            self.first_ids[candidate_indices],
        ]
        return fields[0], np.rec.fromarrays(fields, OCCURRENCE_DTYPE)

    def trimmed(self, is_candidate: np.ndarray, has_earlier_doc: np.ndarray) -> Columns:
        in_earlier_block = np.zeros(len(self.runs), bool)
        in_earlier_block[np.flatnonzero(is_candidate)] = has_earlier_doc
        is_duplicate = np.repeat(in_earlier_block, self.run_sizes) | (
            self.doc_ids > np.repeat(self.first_ids, self.run_sizes)
        )
        coverage_deltas = np.zeros(len(self.words.starts) + 1, np.int32)
        coverage_deltas[self.starts[is_duplicate]] += 1
        coverage_deltas[self.starts[is_duplicate] + self.width] -= 1
        remove_mask = np.cumsum(coverage_deltas[:-1]) > 0
        n_removed = self.words.per_text(remove_mask).astype(np.int64)
        return (
            self.rows["doc_id"],
            self.words.counts,
            n_removed,
            self._joined(~remove_mask),
            self._spans(remove_mask),
        )

    def _joined(self, keep_mask: np.ndarray) -> pa.Array:
        words = self.words
        offsets = np.append(
            np.column_stack([words.starts[keep_mask], words.ends[keep_mask]]),
            len(words.data),
        )
        words_and_gaps = to_binary_array(words.data, offsets).cast(pa.binary())
        words_by_text = pa.ListArray.from_arrays(
            sizes_to_offsets(words.per_text(keep_mask)), words_and_gaps[::2]
        )
        return pc.binary_join(words_by_text, b" ").view(pa.string())

    def _spans(self, remove_mask: np.ndarray) -> pa.Array:
        word_indices = np.flatnonzero(remove_mask)
        text_indices = self.words.owners[word_indices]
        run_offsets = find_run_offsets(
            word_indices - np.arange(len(word_indices)), text_indices
        )
        text_indices = text_indices[run_offsets[:-1]]
        starts = word_indices[run_offsets[:-1]] - self.words.bounds[text_indices]
        spans = pa.StructArray.from_arrays(
            [starts, starts + np.diff(run_offsets)], ["start", "stop"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_indices, np.arange(len(self.rows) + 1)), spans
        )
