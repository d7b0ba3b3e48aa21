"""Tests that sequence packing preserves every document's tokens and leaves little unused capacity."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from closequarters.llm import queries
from closequarters.llm.documents import read_table
from closequarters.llm.packing import OpenBins, assemble_sequences, pack_documents
from closequarters.llm.tokenizing import BulkTokenizer
from tests.comparison import (
    assert_same_rows,
    sorted_column_values,
    group_rows,
    to_records,
)
from tests.llm.corpus import make_documents, make_edge_case_rows

TEXT_FRAGMENTS = [
    *"aZ9éíàŁ× ,.\n\t'! \u0085 　\x1f\0中😀",
    "'s",
    "'ll",
    "  ",
    "the",
    "...",
    "<|endoftext|>",
]


def tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    encodings = tokenizer.encode_batch_fast(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        ids = np.array([*encoding.ids, 2], "<u4")
        starts = [0, *range((len(ids) - 1) % capacity + 1, len(ids), capacity)]
        for piece, (start, chunk) in enumerate(zip(starts, np.split(ids, starts[1:]))):
            yield {
                "doc_id": doc_id,
                "piece": piece,
                "start": start,
                "length": len(chunk),
                "ids": chunk.tobytes(),
            }


def assert_contiguous(pieces, capacity):
    for sequence in group_rows(
        sorted(pieces, key=lambda piece: piece["offset"]), "sequence_id"
    ).values():
        ends = np.cumsum([piece["length"] for piece in sequence]).tolist()
        assert (
            sorted_column_values(sequence, "offset") == [0, *ends[:-1]]
            and ends[-1] <= capacity
        )


def drop_placement_columns(pieces):
    return [
        {
            name: value
            for name, value in piece.items()
            if name not in ("sequence_id", "offset")
        }
        for piece in pieces
    ]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_bulk_tokenizer_matches_reference_tokenizer(name):
    tokenizer_json = Path(tokenizer_path(name)).read_text(encoding="utf-8")
    bulk = BulkTokenizer(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)

    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
            max_size=4,
        )
    )
    @settings(deadline=None, database=None, max_examples=400)
    def assert_encodings_match(texts):
        encoded = bulk.encode(
            [pa.array(batch, pa.string()) for batch in (texts[:1], texts[1:])]
        )
        actual = [
            ids[start:stop].tolist()
            for ids, bounds in encoded
            for start, stop in zip(bounds, bounds[1:])
        ]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_encodings_match()


def test_open_bins_use_best_fit_and_close_fullest_bin():
    bins = OpenBins(capacity=10, most_open=2)
    assert [bins.place(length) for length in (6, 7, 10, 2)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (1, 7),
    ]
    # Opening a third bin closes bin 1, so its last slot stays unused.
    assert [bins.place(length) for length in (5, 1, 3, 5, 1)] == [
        (3, 0),
        (0, 6),
        (0, 7),
        (3, 5),
        (4, 0),
    ]


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = [
        *make_edge_case_rows(),
        *((30 + count, " a" * count) for count in (62, 63, 64, 127, 128)),
    ]
    packed = pack_documents(
        make_documents(spark, rows),
        tokenizer_path(),
        2,
        sequence_tokens=64,
        open_sequences=3,
    )
    pieces = to_records(packed)
    sequences = group_rows(assemble_sequences(packed), "sequence_id")
    assert_same_rows(drop_placement_columns(pieces), expected_pieces(rows, 64))
    assert_contiguous(pieces, 64)
    for piece in pieces:
        (sequence,) = sequences[piece["sequence_id"],]
        assert sequence["ids"][4 * piece["offset"] :].startswith(piece["ids"])
        assert (
            sequence["doc_ids"][sequence["offsets"].index(piece["offset"])]
            == piece["doc_id"]
        )


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(doc_id, " a" * (doc_id % 50)) for doc_id in range(300)]
    inputs = (
        make_documents(spark, ordering).coalesce(1)
        for ordering in (rows, random.Random(8).sample(rows, 300))
    )
    assert_same_rows(
        *(
            pack_documents(docs, tokenizer_path(), 2, sequence_tokens=64)
            for docs in inputs
        )
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(make_documents(spark, []), tokenizer_path(), 2).isEmpty()


def test_query_packs_all_tokens_within_one_percent_of_optimal(spark, sample_dir):
    pieces = to_records(queries.packed_pieces(spark, sample_dir))
    expected = expected_pieces(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect(),
        1024,
    )
    assert_same_rows(
        drop_placement_columns(pieces),
        [{"ids_crc32": zlib.crc32(piece.pop("ids")), **piece} for piece in expected],
    )
    assert_contiguous(pieces, 1024)
    assert (
        len(set(sorted_column_values(pieces, "sequence_id")))
        < 1.01 * sum(sorted_column_values(pieces, "length")) / 1024
    )
