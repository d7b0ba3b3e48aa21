"""Token ids of many texts at once, with each distinct word encoded only once."""

import json
import os
import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from closequarters.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
FRAGMENTS_PER_CALL = 1024
# A byte-level tokenizer hands such a fragment to its model in one piece.
PLAIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏ]+\z"


class BulkTokenizer:
    """Gives the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A byte-level tokenizer never merges a visible character with the whitespace after it, nor a letter with
    a period or comma. Texts are cut at those places, and only the distinct fragments are encoded. With any
    other kind of tokenizer a whole text is one fragment.
    """

    def __init__(self, definition: str) -> None:
        """``definition`` is the content of a tokenizer's JSON file."""
        # A task has one core. More threads would only spin, and each would hold memory of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        alphabet = sorted(ByteLevel.alphabet())
        self._is_byte_level = vocabulary.keys() >= set(
            alphabet
        ) and _splits_like_byte_level(self._tokenizer)
        # A byte-level token spells each byte with one character. Invisible bytes take those from U+0100 on.
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        visible = np.isin(np.arange(256), list(map(ord, alphabet)))
        self._spelling = np.where(
            visible, np.arange(256), 255 + np.cumsum(~visible)
        ).astype("<u2")

    def encode(
        self, parts: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each array of valid UTF-8 texts: their ids end to end, and the offsets between which each text's lie."""
        fragments, bounds = zip(*map(self._cut, parts))
        numbered = pa.chunked_array(fragments).dictionary_encode().combine_chunks()
        del fragments
        ids_by_number = self._ids_of(numbered.dictionary)
        for text_bounds, first in zip(
            bounds, sizes_to_offsets([part[-1] for part in bounds])
        ):
            ids, offsets = get_bytes_and_offsets(
                ids_by_number.take(numbered.indices.slice(first, text_bounds[-1]))
            )
            yield ids.view(TOKEN_ID_DTYPE), offsets[
                text_bounds
            ] // TOKEN_ID_DTYPE.itemsize

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = get_bytes_and_offsets(texts)
        is_cut = np.zeros(len(data) + 1, bool)
        if self._is_byte_level:
            is_cut[2:-1] = _is_safe_split_point(data[:-2], data[1:-1], data[2:])
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        return to_binary_array(data, cuts).cast(pa.binary()).view(
            pa.string()
        ), np.searchsorted(cuts, offsets)

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        is_plain = (
            np.asarray(pc.match_substring_regex(fragments, PLAIN_WORD_PATTERN), bool)
            & self._is_byte_level
        )
        encoded = [pa.array([], pa.large_binary())]
        for alike, encode in (
            (fragments.filter(~is_plain), self._any),
            (fragments.filter(is_plain), self._plain),
        ):
            encoded += (
                encode(alike[at : at + FRAGMENTS_PER_CALL])
                for at in range(0, len(alike), FRAGMENTS_PER_CALL)
            )
        places = (
            np.where(
                is_plain, np.cumsum(is_plain) + np.sum(~is_plain), np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(encoded).take(places)

    def _plain(self, fragments: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(fragments)
        spelled = self._spelling[data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        ids = [
            token.id
            for start, stop in pairwise(offsets.tolist())
            for token in tokenize(spelled[start:stop])
        ]
        return self._by_fragment(ids, offsets)

    def _any(self, fragments: pa.Array) -> pa.Array:
        strings = fragments.to_pylist()
        if self._is_byte_level:
            (encoding,) = self._tokenizer.encode_batch_fast(
                [strings], is_pretokenized=True, add_special_tokens=False
            )
            return self._by_fragment(encoding.ids, get_bytes_and_offsets(fragments)[1])
        each = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in strings
        )
        return pa.array(
            [np.array(ids, TOKEN_ID_DTYPE).tobytes() for ids in each], pa.large_binary()
        )

    def _by_fragment(self, ids: list[int], byte_offsets: np.ndarray) -> pa.Array:
        packed = np.array(ids, TOKEN_ID_DTYPE)
        return to_binary_array(
            packed,
            np.searchsorted(sizes_to_offsets(self._token_bytes[packed]), byte_offsets),
        )


def _is_safe_split_point(
    second_last: np.ndarray, last: np.ndarray, following: np.ndarray
) -> np.ndarray:
    # No two-byte character with a lead byte from 0xC3 on is a space.
    visible = ((last > ord(" ")) & (last < 0x7F)) | (
        (second_last >= 0xC3) & (second_last <= 0xDF)
    )
    letter = (last >= ord("a")) & (last <= ord("z"))
    space = (following == ord(" ")) | (following == ord("\n"))
    return (visible & space) | (
        letter & ((following == ord(".")) | (following == ord(",")))
    )


def _splits_like_byte_level(tokenizer: Tokenizer) -> bool:
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return False
    splitter = json.loads(tokenizer.pre_tokenizer.__getstate__())
    plain = (
        splitter["type"] == "ByteLevel"
        and splitter["use_regex"]
        and not splitter["add_prefix_space"]
    )
    marks = (
        getattr(tokenizer.model, name, None)
        for name in ("continuing_subword_prefix", "end_of_word_suffix")
    )
    unusual_tokens = (
        token.lstrip
        or token.rstrip
        or token.single_word
        or re.search(r"[.,]|[^!-~]", token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return plain and not any(marks) and not any(unusual_tokens)
