"""Vectorized tokenization of text batches into NumPy arrays, with 64-bit hashes of words and word n-grams."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from closequarters.llm.batches import get_bytes_and_offsets

WHITESPACE = b" \t\n\v\f\r"
# Multipliers of the SplitMix64 generator.
GOLDEN, FIRST_STIR, SECOND_STIR = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
LONG_WORD_BYTES = 48


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * FIRST_STIR
    values ^= values >> 27
    values *= SECOND_STIR
    values ^= values >> 31
    return values


def generate_hash_multipliers(count: int) -> np.ndarray:
    """Generate deterministic pseudo-random odd multipliers, each of which defines a hash function."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN) | 1


def build_byte_class_table(members: bytes) -> bytes:
    """Build a translation table that maps the bytes in ``members`` to 1 and all others to 0."""
    return bytes(value in members for value in range(256))


class TokenizedTexts:
    """Texts split into words on separator bytes. Arrays have one element per word, in order, unless noted otherwise."""

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        lower_case: bool,
        separators: bytes = WHITESPACE,
    ) -> None:
        """Tokenize ``texts``. ``lower_case`` applies to A-Z only, and a null text yields no words."""
        delimited = pc.binary_join_element_wise(
            texts.cast(pa.string()), "", " ", null_handling="replace"
        )
        data, offsets = get_bytes_and_offsets(delimited)
        # Pad the buffer so that an 8-byte read from any offset within a word stays in bounds.
        self._bytes = data.tobytes() + b" " * 8
        if lower_case:
            self._bytes = self._bytes.lower()
        self.data = np.frombuffer(self._bytes, np.uint8)
        boundaries = np.flatnonzero(
            np.diff(self.bytes_in(build_byte_class_table(separators)), prepend=True)
        )
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.lengths = self.ends - self.starts
        # Per-text offsets: text i spans the word indices bounds[i]:bounds[i + 1].
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """Number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    @cached_property
    def hashes(self) -> np.ndarray:
        hashes = mix64(
            self.leading_bytes(self.starts, self.lengths)
            + self.lengths.astype(np.uint64) * GOLDEN
        )
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, LONG_WORD_BYTES, 8):
            bytes_left = self.lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ self.leading_bytes(self.starts[pending] + offset, bytes_left)
            )
            pending = pending[bytes_left > 8]
        for index in pending.tolist():
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def run_hashes(
        self, ngram_size: int, word_hashes: np.ndarray | None = None
    ) -> np.ndarray:
        """Hash the n-gram of ``ngram_size`` words starting at each word, truncated at the end of its text."""
        word_hashes = self.hashes if word_hashes is None else word_hashes
        positions = np.arange(len(word_hashes)) + self.owners * ngram_size
        padded = np.zeros(
            len(word_hashes) + (len(self.counts) + 1) * ngram_size, np.uint64
        )
        padded[positions] = word_hashes
        ngram_hashes = padded[:-ngram_size].copy()
        for offset in range(1, ngram_size):
            ngram_hashes *= GOLDEN
            ngram_hashes += padded[offset : offset - ngram_size]
        return mix64(ngram_hashes[positions])

    def leading_bytes(
        self, starts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Read up to eight bytes of ``data`` from each start offset as a little-endian integer."""
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def bytes_in(self, class_table: bytes) -> np.ndarray:
        """Return a per-byte membership mask over ``data``, given a table from ``build_byte_class_table``."""
        return np.frombuffer(self._bytes.translate(class_table), bool)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.bincount(self.owners, values, len(self.counts))
