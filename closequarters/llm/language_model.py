"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001; Mikolov et al., 2011).

The sorted vocabulary is split into up to 4,096 classes of roughly equal probability mass, so a frequent word
gets its own class and rarer words are grouped by prefix. A token's probability is the product of three
16-way softmaxes that select its class and its add-one smoothed probability within that class. Each softmax
sums hashed weights for four context features: the previous word (bigram), the previous two words (trigram),
the word before the previous one (skip-bigram), and the previous word's suffix.

The weights have a fixed size. The vocabulary grows with the corpus, so it remains a DataFrame: only the most
frequent words are sent to the tasks, and the rest are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil, log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closequarters.llm.batches import (
    Batches,
    Columns,
    sizes_to_offsets,
    map_batches,
    map_slices,
    slice_batches,
)
from closequarters.llm.documents import select_id_and_text, filter_most_frequent
from closequarters.llm.words import GOLDEN, TokenizedTexts
from closequarters.sources.workspace import stage, stage_with_ids

BRANCHES, LEVELS = 16, 3
NUM_CLASSES = BRANCHES**LEVELS
END_TOKEN = 0
# Learning rate per context feature: bigram, trigram, skip-bigram and suffix. Sparser features use lower rates.
LEARNING_RATES = np.array([0.1, 0.02, 0.06, 0.15], np.float32)
TOKENS_PER_STEP = 512
TOKENS_PER_SCORING = 4096
TOKENS_PER_TASK = 2_500_000
UPDATES_PER_SUM = 8
COUNT_BATCH_BYTES = 16 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A word-level language model. Texts are split on ASCII whitespace, ASCII-lowercased and given an end token."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    softmax: "FactoredSoftmax"
    common_words: np.ndarray
    common_counts: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        steps: int = 3,
        hash_bits: int = 15,
        most_common: int = 1 << 20,
    ) -> "LanguageModel":
        """Build the vocabulary and train for one epoch, split into ``steps`` steps.

        In each step, tasks run stochastic gradient descent on their partitions and the updates are averaged.
        At most ``most_common`` words are sent to the tasks. IDs are ignored and duplicate rows are counted
        every time. A model fitted on empty input treats every token as the unknown word, with probability 1.
        """
        texts = select_id_and_text(docs).select("text")
        partial_counts = map_batches(
            texts, _count_tokens, "word bigint, rank bigint, count bigint"
        )
        vocabulary = stage(
            partial_counts.groupBy("word", "rank").agg(F.sum("count").alias("count"))
        )
        common_vocab = (
            filter_most_frequent(vocabulary, F.col("count"), most_common)
            .toArrow()
            .sort_by("rank")
        )
        class_starts = _class_starts(
            common_vocab["rank"].to_numpy(), common_vocab["count"].to_numpy()
        )
        token_counts, distinct_counts = _class_totals(vocabulary, class_starts)

        weights = np.zeros((len(LEARNING_RATES) << hash_bits, BRANCHES), np.float32)
        softmax = FactoredSoftmax(
            class_starts, token_counts + distinct_counts + 1, weights
        )
        num_tasks = max(ceil(token_counts.sum() / steps / TOKENS_PER_TASK), 1)
        for step in range(steps):
            shard = texts.where(
                F.pmod(F.xxhash64("text"), F.lit(steps)) == step
            ).coalesce(num_tasks)
            softmax = replace(
                softmax,
                weights=softmax.weights
                + _compute_mean_update(shard, num_tasks, softmax, 1 / (step + 1)),
            )
        common_arrays = (common_vocab[name].to_numpy() for name in ("word", "count"))
        return cls(
            vocabulary,
            int(token_counts.sum()),
            int(distinct_counts.sum()),
            softmax,
            *common_arrays,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return the log10 probability of each row's text, including duplicate rows and rows with a null ID.

        The columns are ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, ``base_score``
        (add-one unigram baseline) and ``score`` (full model). A null or empty text is scored as a single end token.
        """
        softmax = self.softmax
        common_index = pd.Index(self.common_words)
        common_log_counts = np.append(np.log10(self.common_counts + 1), 0)

        def score_slice(batch: pa.RecordBatch) -> Columns:
            tokens = Tokens(batch["text"])
            starts = tokens.bounds[:-1]
            indices = common_index.get_indexer(tokens.words.view(np.int64))
            rare_offsets = sizes_to_offsets(
                np.add.reduceat(indices < 0, starts, dtype=np.int64)
            )
            rare_words = pa.ListArray.from_arrays(
                rare_offsets, tokens.words[indices < 0].view(np.int64)
            )
            log_sums = (
                np.add.reduceat(terms, starts)
                for terms in (
                    softmax.log10_per_count(tokens),
                    common_log_counts[indices],
                )
            )
            return (
                batch["doc_id"],
                np.diff(tokens.bounds),
                *log_sums,
                np.diff(tokens.bounds - rare_offsets),
                rare_words,
            )

        schema = "doc_id bigint, n_tokens bigint, context double, common double, n_common bigint, rare array<bigint>"
        scored = stage_with_ids(
            map_slices(select_id_and_text(docs), score_slice, schema), "row"
        )
        rare_terms = (
            scored.select("row", F.explode("rare").alias("word"))
            .join(self.vocabulary, "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("n_rare"),
                F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
            )
        )
        log_count_sum = F.col("common") + F.coalesce("rare_logs", F.lit(0.0))
        return scored.join(rare_terms, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
            F.lit(self.train_tokens).cast("bigint").alias("train_tokens"),
            (
                log_count_sum
                - F.col("n_tokens")
                * log10(self.train_tokens + self.distinct_tokens + 1)
            ).alias("base_score"),
            (log_count_sum + F.col("context")).alias("score"),
        )


class Tokens:
    """Tokens for a slice of texts: ``words`` holds their hashes and ``ranks`` their lexicographic sort keys."""

    def __init__(self, texts: pa.Array) -> None:
        self._split = tokenized = TokenizedTexts(texts, lower_case=True)
        self.bounds = sizes_to_offsets(tokenized.counts + 1)
        self.words = self._with_ends(tokenized.hashes)
        self.ranks = self._with_ends(
            tokenized.leading_bytes(tokenized.starts, tokenized.lengths).byteswap() >> 8
        ).view(np.int64)

    def contexts(self) -> np.ndarray:
        """Return one row of hashes per context feature, treating each text as left-padded with end tokens."""
        tokenized = self._split
        suffix_lengths = np.minimum(tokenized.lengths, 3)
        prev_suffix = np.roll(
            self._with_ends(
                tokenized.leading_bytes(tokenized.ends - suffix_lengths, suffix_lengths)
            ),
            1,
        )
        prev_word = np.roll(self.words, 1)
        second_prev_word = np.roll(prev_word, 1) * (prev_word != END_TOKEN)
        return (
            np.stack(
                [
                    prev_word,
                    prev_word + second_prev_word * GOLDEN,
                    second_prev_word,
                    prev_suffix,
                ]
            )
            * GOLDEN
        )

    def _with_ends(self, values: np.ndarray) -> np.ndarray:
        return np.insert(values, self._split.bounds[1:], END_TOKEN)


@dataclass(frozen=True)
class FactoredSoftmax:
    """Model parameters sent to tasks. A class's mass is its add-one smoothed count, plus one for the unknown word."""

    class_starts: np.ndarray
    class_masses: np.ndarray
    weights: np.ndarray

    def log10_per_count(self, tokens: Tokens) -> np.ndarray:
        """Return ``log10(P(class | context) / class mass)`` for each token."""
        classes = _assign_classes(tokens.ranks, self.class_starts)
        log_probs = []
        for weight_indices, priors, target_indices in self._batches(
            tokens, classes, TOKENS_PER_SCORING
        ):
            odds = _odds(self.weights.take(weight_indices, axis=0), priors)
            probs = odds.take(target_indices) / np.einsum("ij->i", odds)
            log_probs.append(
                np.log10(probs).reshape(LEVELS, -1).sum(axis=0, dtype=np.float64)
            )
        return np.concatenate(log_probs) - np.log10(self.class_masses)[classes]

    def train(self, tokens: Tokens, lr_scale: float) -> None:
        """Run SGD in place. When tokens in a mini-batch share a weight row, only the last one's update is applied.

        This gives an unbiased gradient, as in Hogwild (Niu et al., 2011), and keeps frequent contexts from overshooting.
        """
        learning_rates = LEARNING_RATES[:, None, None] * np.float32(lr_scale)
        row_dtype = np.dtype((np.void, self.weights[0].nbytes))
        for weight_indices, priors, target_indices in self._batches(
            tokens, _assign_classes(tokens.ranks, self.class_starts), TOKENS_PER_STEP
        ):
            active_weights = self.weights.take(weight_indices, axis=0)
            gradients = _odds(active_weights, priors)
            gradients /= np.einsum("ij->i", gradients)[:, None]
            gradients.reshape(-1)[target_indices] -= 1
            active_weights -= learning_rates * gradients
            self.weights.view(row_dtype).put(
                weight_indices, active_weights.view(row_dtype)
            )

    def _batches(
        self, tokens: Tokens, classes: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield mini-batches of weight indices, priors and target branches for each softmax on a token's class path."""
        masses = np.pad(
            self.class_masses, (0, NUM_CLASSES - len(self.class_masses))
        ).astype(np.float32)
        priors = np.vstack(
            [
                masses.reshape(BRANCHES**level, BRANCHES, -1).sum(axis=2)
                for level in range(LEVELS)
            ]
        )
        level_widths = BRANCHES ** np.arange(LEVELS)[:, None]
        path_nodes, path_branches = np.divmod(
            np.arange(NUM_CLASSES) // level_widths[::-1], BRANCHES
        )
        path_nodes += (level_widths - 1) // (BRANCHES - 1)

        table_size = len(self.weights) // len(LEARNING_RATES)
        table_offsets = np.arange(0, len(self.weights), table_size)[:, None, None]
        contexts = (tokens.contexts() >> 32).view(np.int64)[:, None, :]
        for start in range(0, len(classes), batch_size):
            batch_classes = classes[start : start + batch_size]
            nodes = path_nodes.take(batch_classes, axis=1)
            weight_indices = (
                contexts[..., start : start + batch_size] + nodes & table_size - 1
            ) + table_offsets
            target_indices = np.arange(nodes.size) * BRANCHES + path_branches.take(
                batch_classes, axis=1
            ).reshape(-1)
            yield weight_indices.reshape(len(table_offsets), -1), priors.take(
                nodes.reshape(-1), axis=0
            ), target_indices


def _odds(active_weights: np.ndarray, priors: np.ndarray) -> np.ndarray:
    odds = np.exp(active_weights.sum(axis=0).clip(-30, 30))
    odds *= priors
    return odds


def _count_tokens(batches: Batches) -> Iterator[Columns]:
    for batch in slice_batches(batches, COUNT_BATCH_BYTES):
        partial_counts = (
            _aggregate_word_counts(tokens.words, tokens.ranks)
            for tokens in (
                Tokens(rows["text"]) for rows in slice_batches(iter([batch]))
            )
        )
        words, ranks, counts = _aggregate_word_counts(
            *map(np.concatenate, zip(*partial_counts))
        )
        yield words.view(np.int64), ranks, counts


def _aggregate_word_counts(
    words: np.ndarray, ranks: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    codes, distinct_words = pd.factorize(words)
    distinct_ranks = np.empty(len(distinct_words), np.int64)
    distinct_ranks[codes] = ranks
    return distinct_words, distinct_ranks, np.bincount(codes, counts).astype(np.int64)


def _class_starts(ranks: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return each class's minimum rank, with boundaries before and after the words at evenly spaced quantiles."""
    if not len(ranks):
        return np.zeros(1, np.int64)
    quantile_positions = np.linspace(0, counts.sum(), NUM_CLASSES // 2, endpoint=False)[
        1:
    ]
    quantile_ranks = ranks[
        np.searchsorted(np.cumsum(counts), quantile_positions, side="right")
    ]
    return np.unique(np.concatenate([[0], quantile_ranks, quantile_ranks + 1]))


def _assign_classes(ranks: np.ndarray, class_starts: np.ndarray) -> np.ndarray:
    codes, distinct_ranks = pd.factorize(ranks)
    return (np.searchsorted(class_starts, distinct_ranks, side="right") - 1)[codes]


def _class_totals(vocabulary: DataFrame, class_starts: np.ndarray) -> np.ndarray:
    """Return the token count and distinct word count for each class."""

    def classify(batches: Batches) -> Iterator[Columns]:
        return (
            (_assign_classes(batch["rank"].to_numpy(), class_starts), batch["count"])
            for batch in batches
        )

    classified = map_batches(
        vocabulary.select("rank", "count"), classify, "class bigint, count bigint"
    )
    totals = np.zeros((2, len(class_starts)), np.int64)
    for class_id, *counts in (
        classified.groupBy("class").agg(F.sum("count"), F.count("*")).collect()
    ):
        totals[:, class_id] = counts
    return totals


def _compute_mean_update(
    texts: DataFrame, num_tasks: int, softmax: FactoredSoftmax, lr_scale: float
) -> np.ndarray:
    """Train on each partition and tree-aggregate the weight deltas into a mean weighted by token count."""

    def train_partition(batches: Batches) -> Iterator[Columns]:
        local_softmax = replace(softmax, weights=softmax.weights.copy())
        num_tokens = 0
        for batch in slice_batches(batches):
            local_softmax.train(tokens := Tokens(batch["text"]), lr_scale)
            num_tokens += len(tokens.words)
        if num_tokens:
            yield [num_tokens], [
                (
                    (local_softmax.weights - softmax.weights) * np.float32(num_tokens)
                ).tobytes()
            ]

    def sum_updates(batches: Batches) -> Iterator[Columns]:
        num_tokens = 0
        delta_sum = np.zeros(num_weights, np.float32)
        for batch in batches:
            num_tokens += batch["tokens"].sum().as_py() or 0
            delta_sum += sum(
                np.frombuffer(delta.as_buffer(), np.float32)
                for delta in batch["change"]
            )
        yield [num_tokens], [delta_sum.tobytes()]

    num_weights = softmax.weights.size
    schema = "tokens bigint, change binary"
    updates = map_batches(texts, train_partition, schema)
    while num_tasks > UPDATES_PER_SUM:
        num_tasks = ceil(num_tasks / UPDATES_PER_SUM)
        updates = map_batches(updates.repartition(num_tasks), sum_updates, schema)
    [(num_tokens, delta_sum)] = map_batches(
        updates.repartition(1), sum_updates, schema
    ).collect()
    return np.frombuffer(delta_sum, np.float32).reshape(
        softmax.weights.shape
    ) / np.float32(max(num_tokens, 1))
