"""NumPy tokenization and hashing match a pure Python reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from closequarters.llm.batches import slice_batches
from closequarters.llm.words import TokenizedTexts
from tests.llm.corpus import split

TEXT_FRAGMENTS = st.sampled_from([*"aAbÉé\0 \n\t\x1c ", "abcdefgh", "x" * 47])
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=25).map("".join), max_size=6
)


def assert_hashes_one_to_one(hashes, values):
    assert (
        len(set(hashes))
        == len(set(values))
        == len(set(zip(hashes, values, strict=True)))
    )


@given(TEXTS, st.booleans(), st.integers(1, 4))
@settings(deadline=None, database=None)
def test_hashes_map_one_to_one_to_words_and_ngrams(texts, lower_case, width):
    actual = TokenizedTexts(pa.array(["cut off", *texts], pa.string())[1:], lower_case)
    expected = [split(text, lower_case) for text in texts]
    assert actual.counts.tolist() == list(map(len, expected))
    assert_hashes_one_to_one(
        actual.hashes.tolist(), [word for tokens in expected for word in tokens]
    )
    ngrams = [
        tuple(tokens[start : start + width])
        for tokens in expected
        for start in range(len(tokens))
    ]
    assert_hashes_one_to_one(actual.run_hashes(width).tolist(), ngrams)


def test_slice_batches_preserves_rows_and_order():
    texts = ["a" * 300, None, "", "b" * 5000, *["c" * 100] * 40]
    batches = [
        batch["text"].to_pylist()
        for batch in slice_batches(iter([pa.record_batch({"text": texts})]), 1000)
    ]
    assert [text for batch in batches for text in batch] == texts
    assert all(sum(len(text or "") for text in batch[1:]) <= 1000 for batch in batches)
