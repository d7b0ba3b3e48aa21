"""Toxicity classifier trained with positive-unlabelled (PU) learning, so no negative labels are needed.

The unlabelled data contains a known fraction of toxic documents, the *class prior*. The risk on negatives is
therefore the risk on the unlabelled data minus the prior times the risk on the positives. Non-negative
PU learning (Kiryo, Niu, du Plessis and Sugiyama, 2017) minimizes this estimate and reverses the gradient
whenever it turns negative, which indicates overfitting.

The model is linear in *cues*: stems (words and word prefixes) that are far more frequent in toxic documents
than in the corpus. A cluster of exact or near duplicates counts as one document throughout; otherwise its rare
words would be selected as cues. Every stem that passes feature selection gets a weight, with no vocabulary cap.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closequarters.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_slices,
    map_text_to_double,
    find_run_offsets,
    slice_batches,
)
from closequarters.llm.documents import select_id_and_text, sample_texts
from closequarters.llm.families import DuplicateClusters
from closequarters.llm.logistic import sigmoid
from closequarters.llm.words import GOLDEN, WHITESPACE, TokenizedTexts, mix64
from closequarters.sources.workspace import stage

SEPARATORS = WHITESPACE + string.punctuation.encode()
STEM_PREFIX_LENGTHS = (4, 5, 6, 7, 8, 10)
# Stem hashes are truncated to this many bits, leaving room for the document index in a 64-bit sort key.
STEM_HASH_BITS = 48
# Only corpus stems that share a hash bucket with a candidate are counted. Collisions affect speed, not correctness.
NUM_HASH_BUCKETS = 1 << 22
# Feature selection thresholds: the fraction of a cue's documents that are toxic, and its log-likelihood ratio in nats.
MIN_PRECISION = 0.3
MIN_EVIDENCE = 7.0
# Start from a positive weight so that a cue keeps one even when other cues already explain its examples.
INITIAL_WEIGHT = 1.5
TRAINING_STEPS = 300
LEARNING_RATE = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier over a vocabulary of hashed stems (``cues``)."""

    cues: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        toxic: DataFrame,
        unlabelled: DataFrame,
        prior: float,
        sample_rows: int = 40_000,
    ) -> "ToxicityModel":
        """Train on toxic and unlabelled documents, where ``prior`` is the toxic fraction of the unlabelled ones.

        Feature selection uses all documents; the weights are fitted on about ``sample_rows`` rows of each input.
        If either input is empty or the prior is 0, the returned model scores every text as 0.
        """
        if not 0 <= prior <= 1:
            raise ValueError("The prior is a share, from 0 to 1.")
        toxic, unlabelled = stage(select_id_and_text(toxic)), select_id_and_text(
            unlabelled
        )
        toxic_count = toxic.count()
        unlabelled_count = unlabelled.count()
        if not (toxic_count and unlabelled_count and prior):
            return cls(np.empty(0, np.int64), np.array([-np.inf, 0.0]))

        clusters = DuplicateClusters(SEPARATORS, toxic=toxic, corpus=unlabelled)

        def with_sample_weights(docs: DataFrame, size_col: str) -> DataFrame:
            return clusters.with_sizes(docs).withColumn(
                "importance", 1 / F.col(size_col)
            )

        weighted_toxic = with_sample_weights(toxic, "toxic")
        corpus = with_sample_weights(unlabelled, "corpus")
        total_weight = F.round(F.sum("importance"))
        num_toxic_clusters, mean_toxic_weight = weighted_toxic.agg(
            total_weight, F.avg(1 / F.col("corpus"))
        ).first()
        (num_corpus_clusters,) = corpus.agg(total_weight).first()
        # Convert the row-level prior to cluster level. Casting to float32 masks Spark's varying summation order.
        prior = min(
            float(
                np.float32(
                    prior * unlabelled_count * mean_toxic_weight / num_corpus_clusters
                )
            ),
            1.0,
        )

        candidates = _find_candidate_stems(weighted_toxic)
        counts = candidates.join(
            _compute_document_frequencies(corpus, candidates), "stem", "left"
        ).fillna(0, "in_corpus")
        selected_stems = counts.where(
            _is_discriminative(num_toxic_clusters, num_corpus_clusters, prior)
        )
        cues = np.sort(selected_stems.select("stem").toArrow()["stem"].to_numpy())
        positive_examples, unlabelled_examples = (
            _Examples.collected(
                with_sample_weights(
                    sample_texts(docs, row_count, sample_rows), size_col
                ),
                cues,
            )
            for docs, row_count, size_col in (
                (toxic, toxic_count, "toxic"),
                (unlabelled, unlabelled_count, "corpus"),
            )
        )
        return cls(
            cues,
            _minimize_pu_risk(positive_examples, unlabelled_examples, prior, len(cues)),
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return a score from 0 to 1, where higher is more likely toxic. Null or empty text is treated as having no cues."""
        vocabulary = pd.Index(self.cues)
        weights = self.weights
        return map_text_to_double(
            lambda texts: sigmoid(
                _Examples.of(_tokenize(texts), vocabulary).logits(weights)
            ),
            text,
        )


def _extract_stems(tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, hash and term frequency of each distinct word or word prefix in each document."""
    hashed_stems = [(tokens.owners, tokens.hashes)]
    doc_indices = tokens.owners
    starts = tokens.starts
    lengths = tokens.lengths
    prefixes = tokens.leading_bytes(starts, lengths)
    for size in STEM_PREFIX_LENGTHS:
        mask = lengths >= size
        doc_indices = doc_indices[mask]
        starts = starts[mask]
        lengths = lengths[mask]
        prefixes = prefixes[mask]
        stems = (
            prefixes << 8 * (8 - size)
            if size <= 8
            else prefixes + tokens.leading_bytes(starts + 8, size - 8) * GOLDEN
        )
        hashed_stems.append((doc_indices, mix64(stems)))
    keys = np.concatenate(
        [
            indices << STEM_HASH_BITS | (hashes >> 64 - STEM_HASH_BITS).view(np.int64)
            for indices, hashes in hashed_stems
        ]
    )
    keys.sort()
    offsets = find_run_offsets(keys)
    keys = keys[offsets[:-1]]
    return keys >> STEM_HASH_BITS, keys & (1 << STEM_HASH_BITS) - 1, np.diff(offsets)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(texts, lower_case=True, separators=SEPARATORS)


def _find_candidate_stems(toxic: DataFrame) -> DataFrame:
    """Return each ``stem`` that occurs in more than one toxic cluster, with its cluster count."""
    counts = _compute_weighted_stem_counts(toxic, np.ones(NUM_HASH_BUCKETS, bool))
    return stage(counts.where("docs > 1").withColumnRenamed("docs", "in_toxic"))


def _compute_document_frequencies(
    corpus: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Count the corpus clusters containing each candidate. Other stems in the same hash buckets are also returned."""
    bucket_mask = np.zeros(NUM_HASH_BUCKETS, bool)
    bucket_mask[
        candidates.select(F.col("stem") % NUM_HASH_BUCKETS)
        .distinct()
        .toArrow()[0]
        .to_numpy()
    ] = True
    return _compute_weighted_stem_counts(corpus, bucket_mask).withColumnRenamed(
        "docs", "in_corpus"
    )


def _compute_weighted_stem_counts(
    docs: DataFrame, bucket_mask: np.ndarray
) -> DataFrame:
    """For each ``stem`` in a selected hash bucket, sum the ``importance`` of the documents that contain it."""
    packed_mask = np.packbits(bucket_mask)

    def count_stems(batches: Batches) -> Iterator[Columns]:
        unpacked_mask = np.unpackbits(packed_mask).view(bool)

        def extract_weighted_stems(batch: pa.RecordBatch) -> Columns:
            doc_indices, stems, _ = _extract_stems(_tokenize(batch["text"]))
            is_selected = unpacked_mask[stems & NUM_HASH_BUCKETS - 1]
            return (
                stems[is_selected],
                batch["importance"].to_numpy()[doc_indices[is_selected]],
            )

        for chunk in slice_batches(batches, 8 << 20):
            stems, sample_weights = map(
                np.concatenate,
                zip(*map(extract_weighted_stems, slice_batches(iter([chunk])))),
            )
            codes, unique_stems = pd.factorize(stems)
            yield unique_stems, np.bincount(codes, sample_weights)

    partial_counts = map_batches(
        docs.select("text", "importance"), count_stems, "stem bigint, docs double"
    )
    return partial_counts.groupBy("stem").agg(F.round(F.sum("docs"), 6).alias("docs"))


def _is_discriminative(num_toxic: float, num_corpus: float, prior: float) -> Column:
    """Check whether a stem occurs at a significantly higher rate in toxic clusters than in corpus clusters."""
    rate = (F.least("in_toxic", F.lit(num_toxic)) + 1e-6) / (num_toxic + 2e-6)
    base_rate = (F.col("in_corpus") + 1) / (num_corpus + 2)
    evidence = num_toxic * (
        rate * F.log(rate / base_rate)
        + (1 - rate) * F.log((1 - rate) / (1 - base_rate))
    )
    return (
        (rate > base_rate)
        & (prior * rate / base_rate >= MIN_PRECISION)
        & (evidence >= MIN_EVIDENCE)
    )


@dataclass(frozen=True)
class _Examples:
    """Sparse document-by-cue feature matrix in COO format, with each document's word count and sample weight."""

    word_counts: np.ndarray
    importance: np.ndarray
    rows: np.ndarray
    cues: np.ndarray
    strengths: np.ndarray

    @classmethod
    def of(cls, tokens: TokenizedTexts, vocabulary: pd.Index) -> "_Examples":
        """Vectorize tokenized texts, scaled so that a cue occurring once in 200 words has a feature value of 1."""
        doc_indices, stems, counts = _extract_stems(tokens)
        cue_indices = vocabulary.get_indexer(stems)
        rows, cues, counts = (
            array[cue_indices >= 0] for array in (doc_indices, cue_indices, counts)
        )
        values = np.log2(1 + counts * 400 / (tokens.counts[rows] + 200))
        return cls(tokens.counts, np.ones(len(tokens.counts)), rows, cues, values)

    @classmethod
    def collected(cls, sample: DataFrame, cues: np.ndarray) -> "_Examples":
        """Vectorize rows of ``text`` and ``importance`` and collect them in an order independent of partitioning."""
        vocabulary = pd.Index(cues)

        def vectorize(batch: pa.RecordBatch) -> Columns:
            examples = cls.of(tokens := _tokenize(batch["text"]), vocabulary)
            offsets = np.searchsorted(examples.rows, np.arange(len(batch) + 1))
            list_arrays = (
                pa.ListArray.from_arrays(offsets, array)
                for array in (examples.cues, examples.strengths)
            )
            return batch["importance"], tokens.counts, *list_arrays

        schema = (
            "importance double, words bigint, cues array<int>, strengths array<double>"
        )
        vectors = map_slices(sample, vectorize, schema)
        table = (
            vectors.withColumn("order", F.xxhash64(*vectors.columns))
            .toArrow()
            .sort_by("order")
        )
        indices, values = (
            table[name].combine_chunks() for name in ("cues", "strengths")
        )
        coo_arrays = (
            array.to_numpy()
            for array in (
                indices.value_parent_indices(),
                indices.flatten(),
                values.flatten(),
            )
        )
        return cls(
            table["words"].to_numpy(), table["importance"].to_numpy(), *coo_arrays
        )

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Compute logits. ``weights`` holds the intercept, a length penalty for chance matches, and one weight per cue."""
        cue_scores = np.bincount(
            self.rows, self.strengths * weights[2:][self.cues], len(self.word_counts)
        )
        return weights[0] - weights[1] * self._lengths() + cue_scores

    def risk(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the weighted mean sigmoid loss with all examples labelled negative, and its gradient."""
        losses = sigmoid(self.logits(weights))
        sample_weights = self.importance / self.importance.sum()
        logit_grads = sample_weights * losses * (1 - losses)
        cue_grads = np.bincount(
            self.cues, self.strengths * logit_grads[self.rows], len(weights) - 2
        )
        return sample_weights @ losses, np.concatenate(
            [[logit_grads.sum(), -logit_grads @ self._lengths()], cue_grads]
        )

    def _lengths(self) -> np.ndarray:
        return np.sqrt(self.word_counts / 1000)


def _minimize_pu_risk(
    positives: _Examples, unlabelled: _Examples, prior: float, num_cues: int
) -> np.ndarray:
    """Run gradient descent on the non-negative PU risk, clipping the cue weights and length penalty at zero."""
    weights = np.concatenate(
        [[np.log(prior / max(1 - prior, 1e-6)), 0], np.full(num_cues, INITIAL_WEIGHT)]
    )
    for step in range(TRAINING_STEPS):
        (positive_risk, positive_grad), (unlabelled_risk, unlabelled_grad) = (
            positives.risk(weights),
            unlabelled.risk(weights),
        )
        negative_risk = unlabelled_risk - prior * positive_risk
        negative_grad = unlabelled_grad - prior * positive_grad
        # The loss for the positive label is 1 minus the loss for the negative label.
        grad = (
            negative_grad - prior * positive_grad
            if negative_risk >= 0
            else -negative_grad
        )
        weights -= LEARNING_RATE * (1 - step / TRAINING_STEPS) * grad / prior
        weights[1:] = np.maximum(weights[1:], 0)
    return weights
