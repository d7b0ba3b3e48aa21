"""A weakly supervised document quality classifier that needs no labeled data.

For each defect type, overlapping heuristic labeling functions vote on every document. Expectation-maximization
(Dawid and Skene, 1979) estimates their accuracies from their agreement, turning the votes into a probability
that the document has no defect. These soft labels then train a logistic regression on hashed words and word
shapes, which also scores documents on which the labeling functions abstain.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from closequarters.llm.batches import (
    Columns,
    binaries_as_rows,
    map_slices,
    map_text_to_double,
    rows_as_binaries,
    find_run_offsets,
)
from closequarters.llm.documents import select_id_and_text, sample_texts
from closequarters.llm.logistic import fit_logistic, sigmoid
from closequarters.llm.words import TokenizedTexts, build_byte_class_table, mix64

BAD, ABSTAIN, GOOD = -1, 0, 1
ACCEPTANCE_THRESHOLD = 0.5


@dataclass(frozen=True)
class LabelingFunction:
    """Votes by comparing a metric to the ``good`` and ``bad`` thresholds. Abstains between them and on short texts."""

    defect: str
    good: float
    bad: float
    fewest_words: int = 1

    def vote(self, metric: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        severity = (metric - self.good) / (self.bad - self.good)
        return np.select(
            [word_counts < self.fewest_words, severity <= 0, severity >= 1],
            [ABSTAIN, GOOD, BAD],
            ABSTAIN,
        )


# Each key names the metric being thresholded, as a fraction of a text's characters or words.
LABELING_FUNCTIONS = {
    "symbol_characters": LabelingFunction("clutter", good=0.03, bad=0.07),
    "letters_and_digits": LabelingFunction(
        "clutter", good=0.88, bad=0.75, fewest_words=3
    ),
    "capital_characters": LabelingFunction(
        "clutter", good=0.25, bad=0.45, fewest_words=3
    ),
    "plain_words": LabelingFunction("clutter", good=0.85, bad=0.6, fewest_words=3),
    "words_ending_in_two_marks": LabelingFunction("clutter", good=0.04, bad=0.15),
    "short_words": LabelingFunction("clutter", good=0.12, bad=0.03, fewest_words=30),
    "sentence_ends": LabelingFunction("clutter", good=0.02, bad=0.005, fewest_words=60),
    "lone_marks": LabelingFunction("menu", good=0.08, bad=0.15, fewest_words=20),
    "lone_symbols": LabelingFunction("menu", good=0.05, bad=0.12, fewest_words=20),
    "words_between_lone_marks": LabelingFunction(
        "menu", good=0.04, bad=0.1, fewest_words=20
    ),
    "stuttered_words": LabelingFunction(
        "repetition", good=0.1, bad=0.3, fewest_words=5
    ),
    "commonest_word": LabelingFunction(
        "repetition", good=0.08, bad=0.3, fewest_words=12
    ),
    "repeated_pairs": LabelingFunction(
        "repetition", good=0.35, bad=0.55, fewest_words=12
    ),
    "repeated_trigrams": LabelingFunction(
        "repetition", good=0.25, bad=0.5, fewest_words=12
    ),
}
DEFECTS = np.array([lf.defect for lf in LABELING_FUNCTIONS.values()])

LOWERCASE_LETTERS = string.ascii_lowercase.encode() + bytes(range(0x80, 0x100))
UPPERCASE_LETTERS = string.ascii_uppercase.encode()
DIGITS = string.digits.encode()
SYMBOLS = b"#$%&*+<=>@[\\]^_`{|}~"
# Word shapes map each letter or digit to a single representative of its character class.
CHARACTER_CLASSES = {
    byte: chars[0]
    for chars in (LOWERCASE_LETTERS, UPPERCASE_LETTERS, DIGITS)
    for byte in chars
}
BYTE_TO_SHAPE = np.array(
    [CHARACTER_CLASSES.get(byte, byte) for byte in range(256)], np.uint8
)
WORD_BUCKETS = 128
SHAPE_BUCKETS = 368
REPEAT_BUCKETS = 16
NUM_FEATURES = WORD_BUCKETS + SHAPE_BUCKETS + REPEAT_BUCKETS
EM_STEPS = 100
RIDGE_PENALTY = 0.03


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model for one defect type: the class prior and each labeling function's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model to distinct vote patterns and their document counts."""
        p_good = np.clip(1 - 0.5 * (votes == BAD).sum(axis=1), 0, 1)
        for _ in range(EM_STEPS):
            good_counts = counts * p_good
            bad_counts = counts * (1 - p_good)
            # Pseudocounts of two correct votes and one incorrect vote per function prevent label switching.
            model = cls(
                (good_counts.sum() + 2) / (counts.sum() + 3),
                (good_counts @ (votes == GOOD) + 2)
                / (good_counts @ (votes != ABSTAIN) + 3),
                (bad_counts @ (votes == BAD) + 2)
                / (bad_counts @ (votes != ABSTAIN) + 3),
            )
            p_good = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each document is good, given its votes."""
        good_vote_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_vote_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_vote_weights
            - (votes == BAD) @ bad_vote_weights
        )


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on hashed features, with the per-defect label models that produced its training labels."""

    labels: dict[str, LabelModel]
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, docs: DataFrame, sample_rows: int = 20_000) -> "QualityModel":
        """Fit the label models on all documents, then train the classifier on about ``sample_rows`` of them."""
        votes_df = map_slices(
            select_id_and_text(docs),
            lambda batch: _compute_votes_and_features(batch, False),
            "votes binary",
        )
        # Collects at most one row per possible vote pattern.
        patterns = votes_df.groupBy("votes").count().toArrow().sort_by("votes")
        votes, counts = (
            binaries_as_rows(patterns["votes"], np.int8, len(LABELING_FUNCTIONS)),
            patterns["count"].to_numpy(),
        )
        label_models = {
            defect: LabelModel.fit(votes[:, DEFECTS == defect], counts)
            for defect in np.unique(DEFECTS).tolist()
        }

        sample_df = sample_texts(docs, int(counts.sum()), sample_rows)
        sample = map_slices(
            sample_df,
            lambda batch: _compute_votes_and_features(batch, True),
            "votes binary, features binary",
        ).toArrow()
        sample = sample.sort_by([("features", "ascending"), ("votes", "ascending")])
        votes = binaries_as_rows(sample["votes"], np.int8, len(LABELING_FUNCTIONS))
        p_good = np.prod(
            [
                model.posterior(votes[:, DEFECTS == defect])
                for defect, model in label_models.items()
            ],
            axis=0,
        )
        has_votes = votes.any(axis=1)
        features = binaries_as_rows(sample["features"], np.float16, NUM_FEATURES)[
            has_votes
        ].astype(np.float32)
        return cls(
            label_models,
            *fit_logistic(
                features, np.clip(p_good[has_votes], 1e-3, 1 - 1e-3), RIDGE_PENALTY
            ),
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the text is good, or 0 if it is null or has no words."""
        return map_text_to_double(self._scores, text)

    def _scores(self, texts: pa.Array) -> np.ndarray:
        words = TokenizedTexts(texts, lower_case=False)
        return sigmoid(_extract_features(words) @ self.weights + self.intercept) * (
            words.counts > 0
        )


def keep_good_documents(
    docs: DataFrame, model: QualityModel | None = None
) -> DataFrame:
    """Filter to the rows that ``model`` accepts, keeping all columns. By default, fit a model on ``docs``.

    Only the text is scored, so ids may be null and duplicate rows get the same result. Texts with no words are dropped.
    """
    return docs.filter(
        (model or QualityModel.fit(docs)).score() >= ACCEPTANCE_THRESHOLD
    )


def _compute_votes_and_features(batch: pa.RecordBatch, with_features: bool) -> Columns:
    words = TokenizedTexts(batch["text"], lower_case=False)
    votes = rows_as_binaries(_apply_labeling_functions(words))
    return (
        [votes, rows_as_binaries(_extract_features(words).astype(np.float16))]
        if with_features
        else [votes]
    )


def _apply_labeling_functions(words: TokenizedTexts) -> np.ndarray:
    def count_per_word(chars: bytes) -> np.ndarray:
        return np.add.reduceat(
            words.bytes_in(build_byte_class_table(chars)), words.starts, dtype=np.int32
        )

    n_letters = count_per_word(LOWERCASE_LETTERS + UPPERCASE_LETTERS)
    n_digits = count_per_word(DIGITS)
    is_punct = words.bytes_in(build_byte_class_table(string.punctuation.encode()))
    last_is_punct = is_punct[words.ends - 1]
    second_last_is_punct = is_punct[words.ends - 2]
    is_plain_word = (n_letters > 0) & (n_letters + last_is_punct == words.lengths)
    is_non_alnum = n_letters + n_digits == 0
    n_symbols = count_per_word(SYMBOLS)
    word_text_indices, word_freqs = _count_hashes_per_text(words, words.hashes)
    max_word_freq = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_word_freq, word_text_indices, word_freqs)

    def count_duplicate_ngrams(n: int) -> np.ndarray:
        text_indices, freqs = _count_hashes_per_text(words, words.run_hashes(n))
        return np.bincount(text_indices, freqs - 1, len(words.counts))

    n_chars = np.maximum(words.per_text(words.lengths), 1)
    n_words = np.maximum(words.counts, 1)
    metrics = {
        "symbol_characters": words.per_text(n_symbols) / n_chars,
        "letters_and_digits": words.per_text(n_letters + n_digits) / n_chars,
        "capital_characters": words.per_text(count_per_word(UPPERCASE_LETTERS))
        / n_chars,
        "plain_words": words.per_text(is_plain_word | (n_digits > 0)) / n_words,
        "words_ending_in_two_marks": words.per_text(
            last_is_punct & second_last_is_punct
        )
        / n_words,
        "short_words": words.per_text(is_plain_word & (n_letters <= 3)) / n_words,
        "sentence_ends": words.per_text(
            is_plain_word & np.isin(words.data[words.ends - 1], list(b".?!"))
        )
        / n_words,
        "lone_marks": words.per_text(is_non_alnum) / n_words,
        "lone_symbols": words.per_text(n_symbols == words.lengths) / n_words,
        "words_between_lone_marks": words.per_text(
            is_non_alnum & np.roll(is_non_alnum, -2) & (words.remaining > 2)
        )
        / n_words,
        "stuttered_words": words.per_text(_flag_consecutive_repeats(words)) / n_words,
        "commonest_word": max_word_freq / n_words,
        "repeated_pairs": count_duplicate_ngrams(2) / n_words,
        "repeated_trigrams": count_duplicate_ngrams(3) / n_words,
    }
    votes = [
        lf.vote(metrics[name], words.counts) for name, lf in LABELING_FUNCTIONS.items()
    ]
    return np.column_stack(votes).astype(np.int8)


def _extract_features(words: TokenizedTexts) -> np.ndarray:
    """Return the square roots of each text's normalized word hash, word shape and trigram frequency histograms."""
    shapes = np.minimum(words.lengths // 4, 2).astype(
        np.uint64
    ) << 1 | _flag_consecutive_repeats(words)
    for positions in (
        words.starts,
        words.ends - 1,
        np.maximum(words.ends - 2, words.starts),
    ):
        shapes = shapes << 8 | BYTE_TO_SHAPE[words.data[positions]]
    trigram_text_indices, trigram_freqs = _count_hashes_per_text(
        words, words.run_hashes(3)
    )
    log_freqs = np.minimum(np.log2(trigram_freqs), REPEAT_BUCKETS - 1)

    def build_histograms(
        text_indices: np.ndarray,
        values: np.ndarray,
        n_buckets: int,
        weights: np.ndarray | None = None,
    ) -> np.ndarray:
        flat_indices = text_indices * n_buckets + (values % n_buckets).astype(np.int64)
        return np.bincount(
            flat_indices, weights, len(words.counts) * n_buckets
        ).reshape(-1, n_buckets)

    counts = np.hstack(
        [
            build_histograms(words.owners, words.hashes, WORD_BUCKETS),
            build_histograms(words.owners, mix64(shapes), SHAPE_BUCKETS),
            build_histograms(
                trigram_text_indices, log_freqs, REPEAT_BUCKETS, trigram_freqs
            ),
        ]
    )
    return np.sqrt(counts / np.maximum(words.counts, 1)[:, None])


def _flag_consecutive_repeats(words: TokenizedTexts) -> np.ndarray:
    return (words.hashes == np.roll(words.hashes, -1)) & (words.remaining > 1)


def _count_hashes_per_text(
    words: TokenizedTexts, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, hash) pair."""
    keys = np.sort(words.owners << 40 | (hashes >> 24).view(np.int64))
    run_offsets = find_run_offsets(keys)
    return keys[run_offsets[:-1]] >> 40, np.diff(run_offsets)
