"""Pack documents into training sequences with bounded-space best-fit bin packing (Csirik and Johnson, 2001).

Each partition is packed independently as it is tokenized, so no shuffle is needed. A task keeps a bounded
number of sequences open and tracks only their free space, not their tokens. Within each few megabytes of
text, pieces are placed longest first so that shorter ones fill the gaps.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closequarters.llm.batches import (
    Batches,
    Columns,
    to_binary_array,
    sizes_to_offsets,
    map_batches,
    slice_batches,
)
from closequarters.llm.documents import select_id_and_text
from closequarters.llm.tokenizing import BulkTokenizer

LOOKAHEAD_BYTES = 4 << 20
# Larger batches have a lower proportion of distinct words to tokenize.
TOKENIZE_BATCH_BYTES = 40 << 20
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    sequence_tokens: int = 1024,
    open_sequences: int = 4096,
) -> DataFrame:
    """Tokenize documents, append ``eos_token_id`` to each, and pack them into sequences of at most ``sequence_tokens``.

    A document is split only if it exceeds the sequence length: the remainder comes first, then full-length
    pieces. Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (within the document),
    ``length``, ``ids`` (little-endian uint32 token IDs), ``sequence_id`` and ``offset`` (within the sequence).

    A null or empty text yields only the end token. Every row is packed, including duplicates and rows with
    a null ID. Placement depends on which rows are in each partition but not on their order, so task retries
    are deterministic. ``tokenizer_path`` only needs to be readable on the calling machine.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        bins = OpenBins(sequence_tokens, open_sequences)
        for batch, (token_ids, doc_offsets) in _tokenize_batches(
            batches, tokenizer_json
        ):
            doc_indices, piece_indices, starts, lengths = _split_into_pieces(
                np.diff(doc_offsets) + 1, sequence_tokens
            )
            longest_first = np.argsort(-lengths, kind="stable")
            placements = np.empty((len(lengths), 2), np.int64)
            placements[longest_first] = list(
                map(bins.place, lengths[longest_first].tolist())
            )
            packed_ids = to_binary_array(
                np.insert(token_ids, doc_offsets[1:], eos_token_id),
                sizes_to_offsets(lengths),
            )
            yield batch["doc_id"].take(
                doc_indices
            ), piece_indices, starts, lengths, packed_ids, placements[:, 0], placements[
                :, 1
            ]

    texts = select_id_and_text(docs).withColumn("text", F.make_valid_utf8("text"))
    pieces = map_batches(
        texts.sortWithinPartitions("doc_id", "text"), pack_partition, PIECE_SCHEMA
    )
    partition_offset = F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    return pieces.withColumn("sequence_id", partition_offset + F.col("sequence_id"))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


class OpenBins:
    """Best-fit packer with at most ``most_open`` open bins. Bit ``n`` of ``_spaces`` is set if one has ``n`` free slots."""

    def __init__(self, capacity: int, most_open: int) -> None:
        if min(capacity, most_open) < 1:
            raise ValueError(
                "Packing needs at least one open bin with at least one place."
            )
        self._capacity = capacity
        self._most_open = most_open
        self._by_space: list[list[int]] = [[] for _ in range(capacity)]
        self._spaces = self._open = self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest bin that fits it, or in a new bin, and return the bin ID and offset."""
        if candidate_mask := self._spaces >> length << length:
            bin_id, free_space = self._take_fullest(candidate_mask)
        else:
            bin_id, free_space = self._started, self._capacity
            self._started += 1
        if remaining_space := free_space - length:
            self._by_space[remaining_space].append(bin_id)
            self._spaces |= 1 << remaining_space
            self._open += 1
        if self._open > self._most_open:
            self._take_fullest(self._spaces)
        return bin_id, self._capacity - free_space

    def _take_fullest(self, space_mask: int) -> tuple[int, int]:
        free_space = (space_mask & -space_mask).bit_length() - 1
        bin_id = self._by_space[free_space].pop()
        if not self._by_space[free_space]:
            self._spaces ^= 1 << free_space
        self._open -= 1
        return bin_id, free_space


def _tokenize_batches(
    batches: Batches, tokenizer_json: str
) -> Iterator[tuple[pa.RecordBatch, tuple[np.ndarray, np.ndarray]]]:
    tokenizer = None
    for batch in slice_batches(batches, TOKENIZE_BATCH_BYTES):
        tokenizer = tokenizer or BulkTokenizer(tokenizer_json)
        slices = list(slice_batches(iter([batch]), LOOKAHEAD_BYTES))
        yield from zip(slices, tokenizer.encode([rows["text"] for rows in slices]))


def _split_into_pieces(
    doc_lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, ...]:
    """Return each piece's document index, index within the document, start offset and length."""
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - sizes_to_offsets(piece_counts)[doc_indices]
    )
    stops = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(stops - capacity, 0)
    return doc_indices, piece_indices, starts, stops - starts
