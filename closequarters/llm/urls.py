"""Rule-based URL filtering, with a fallback classifier trained on the URLs that the rules match.

One character n-gram model is trained on accepted URLs and another on rejected URLs. Both are variable-order
Markov models with Witten-Bell smoothing, which weights longer contexts by how often they were observed.
Their per-character log-likelihood ratio is calibrated into a probability on held-out URLs.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closequarters.llm.batches import (
    SLICE_BYTES,
    Columns,
    get_bytes_and_offsets,
    map_slices,
    map_text_to_double,
    find_run_offsets,
)
from closequarters.llm.documents import total_text_bytes
from closequarters.llm.logistic import fit_logistic
from closequarters.sources.workspace import stage

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# An n-gram is packed into 64 bits: the character in the low byte, its context in the next six, its order in the top.
MAX_CONTEXT_LENGTH = 6
CALIBRATION_FOLDS = 5
RATIO_STEP = 0.002
# Backoff weight per distinct character following a context. Higher values reduce sensitivity to noisy examples.
ESCAPE_WEIGHT = 16
# Lowercase letters and map every digit to 0.
NORMALIZATION_TABLE = bytes.maketrans(string.digits.encode(), b"0" * 10).lower()


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on the lowercase ``host`` or its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    def __str__(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], block_threshold: float = 0.5
) -> DataFrame:
    """Assign an allow or block verdict to every row of ``pages`` (``page_id``, ``url``).

    The longest matching rule applies, with ties broken by the longer host and then in favour of ``block``.
    An unmatched URL is blocked if its predicted probability exceeds ``block_threshold``. That probability is 0
    unless the rules yield training examples of both classes. The output columns are ``page_id``,
    ``host``, ``path``, ``rule`` (nullable), ``verdict`` and ``block_probability``.

    A null URL, or one without ``://``, has an empty host and path. IDs are passed through and may be null.
    Duplicate rows each count in training and get the same verdict.
    """
    url = F.coalesce("url", F.lit(""))
    host = F.translate(
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    path = F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2)
    parsed = pages.select(
        "page_id", url.alias("url"), host.alias("host"), path.alias("path")
    )
    with_rule = parsed.withColumn("fit", _match_longest_rule(rules))
    examples = with_rule.where(F.col("fit").isNotNull()).select(
        "url", (F.col("fit.verdict") == BLOCK).alias("rejected")
    )
    prediction = F.when(F.col("block_probability") > block_threshold, BLOCK).otherwise(
        ALLOW
    )
    return (
        UrlModel.fit(examples)
        .with_rejection_chance(with_rule, "block_probability")
        .select(
            "page_id",
            "host",
            "path",
            "fit.rule",
            F.coalesce("fit.verdict", prediction).alias("verdict"),
            "block_probability",
        )
    )


@dataclass(frozen=True)
class UrlModel:
    """N-gram counts for both character models, and a linear calibration from log-likelihood ratio to log-odds."""

    counts: DataFrame
    fits_memory: bool
    slope: float = 0.0
    intercept: float = -np.inf

    @classmethod
    def fit(cls, examples: DataFrame, most_grams: int = 1 << 20) -> "UrlModel":
        """Train on rows of ``url`` and ``rejected``, using 80% for n-gram counts and 20% for calibration.

        N-grams are never pruned. If there are more than ``most_grams``, scoring uses a join instead of collecting them.
        If the holdout set is missing either class, all rows are used for calibration.
        """
        urls = examples.select(
            F.coalesce("url", F.lit("")).alias("text"), "rejected"
        ).dropna()
        is_holdout = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0
        partial_counts = map_slices(
            urls.where(~is_holdout),
            _count_ngrams,
            "gram bigint, seen bigint, rejected bigint",
        )
        totals = stage(
            partial_counts.groupBy("gram").agg(
                F.sum("seen").alias("seen"), F.sum("rejected").alias("rejected")
            )
        )
        model = cls(totals, totals.count() <= most_grams)
        return (
            model._calibrated(urls.where(is_holdout))
            or model._calibrated(urls)
            or model
        )

    def ratio(self, url: Column | str) -> Column:
        """Return the URL's log-likelihood ratio of rejected to accepted, in nats per character."""
        return map_text_to_double(
            partial(
                _compute_likelihood_ratios, *_build_char_models(self.counts.toArrow())
            ),
            url,
        )

    def rejection_chance(self, url: Column | str) -> Column:
        """Return the rejection probability. Collects all n-grams like ``ratio``; use ``with_rejection_chance`` for large models."""
        return self._chance(self.ratio(url))

    def with_rejection_chance(self, pages: DataFrame, output_col: str) -> DataFrame:
        """Add the rejection probability of each page's ``url`` as ``output_col``."""
        return self._with_ratio(pages, "url", output_col).withColumn(
            output_col, self._chance(F.col(output_col))
        )

    def _chance(self, ratio: Column) -> Column:
        return 1 / (1 + F.exp(-ratio * self.slope - self.intercept))

    def _with_ratio(self, rows: DataFrame, url_col: str, output_col: str) -> DataFrame:
        if self.fits_memory:
            return rows.withColumn(output_col, self.ratio(url_col))
        keyed_rows = rows.select(
            F.coalesce(url_col, F.lit("")).alias("text"), F.struct("*").alias("row")
        )
        ratios = stage(
            _compute_ratios_by_join(keyed_rows.select("text").distinct(), self.counts)
        )
        return keyed_rows.join(ratios, "text").select(
            "row.*", F.col("ratio").alias(output_col)
        )

    def _calibrated(self, urls: DataFrame) -> "UrlModel | None":
        """Fit Platt scaling on a histogram of ratios. Ratios are bounded, which limits the number of bins collected."""
        scored = self._with_ratio(urls, "text", "ratio")
        histogram = scored.groupBy(
            F.round(F.col("ratio") / RATIO_STEP).alias("bin"), "rejected"
        ).count()
        bins, rejected, counts = (
            np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
        )
        num_blocked = counts @ rejected
        num_allowed = counts @ (1 - rejected)
        if not (num_blocked and num_allowed):
            return None
        targets = np.where(
            rejected, (num_blocked + 1) / (num_blocked + 2), 1 / (num_allowed + 2)
        )
        [slope], intercept = fit_logistic(
            bins[:, None] * RATIO_STEP, targets, 1e-3, counts
        )
        return replace(self, slope=float(slope), intercept=intercept)


class CharNgramModel:
    """Predicts the next byte of a URL from n-gram counts. The n-grams must be sorted in ascending order."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        ngrams = ngrams[counts > 0]
        counts = counts[counts > 0]
        offsets = find_run_offsets(ngrams >> 8)
        self._grams = pd.Index(ngrams)
        self._contexts = pd.Index(ngrams[offsets[:-1]] >> 8)
        # The last element of each array is the default for unseen n-grams or contexts (index -1).
        self._counts = np.append(counts, 0)
        self._totals = np.append(np.add.reduceat(counts, offsets[:-1]), 0)
        self._escapes = np.append(np.diff(offsets), 1) * ESCAPE_WEIGHT

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a probability per column of ``extract_char_ngrams``. Contexts with many distinct successors back off more."""
        estimate = np.full(ngrams.shape[1], 1 / 256)
        for order_ngrams in ngrams:
            counts = self._counts[self._grams.get_indexer(order_ngrams)]
            context_indices = self._contexts.get_indexer(order_ngrams >> 8)
            escapes = self._escapes[context_indices]
            estimate = (counts + escapes * estimate) / (
                self._totals[context_indices] + escapes
            )
        return estimate


def extract_char_ngrams(urls: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an n-gram matrix (one row per order, one column per byte or URL terminator) and the URL offsets."""
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(
            urls.cast(pa.string()), "", "\0", null_handling="replace"
        )
    )
    characters = np.frombuffer(
        data.tobytes().translate(NORMALIZATION_TABLE), np.uint8
    ).astype(np.int64)
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    ngrams = [characters]
    for lag in range(1, MAX_CONTEXT_LENGTH + 1):
        ngrams.append(
            ngrams[-1]
            + (np.roll(characters, lag) * (positions >= lag) << 8 * lag)
            + (1 << 56)
        )
    return np.stack(ngrams), offsets


def _compute_likelihood_ratios(
    accepted: CharNgramModel, rejected: CharNgramModel, urls: pa.Array
) -> np.ndarray:
    ngrams, offsets = extract_char_ngrams(urls)
    log_ratios = np.log(rejected.probabilities(ngrams) / accepted.probabilities(ngrams))
    return np.add.reduceat(log_ratios, offsets[:-1]) / np.diff(offsets)


def _build_char_models(counts: pa.Table) -> tuple[CharNgramModel, CharNgramModel]:
    """Build the character models for accepted and rejected URLs, in that order."""
    sorted_counts = counts.sort_by("gram")
    ngrams, totals, rejected = (
        sorted_counts[name].to_numpy() for name in ("gram", "seen", "rejected")
    )
    return CharNgramModel(ngrams, totals - rejected), CharNgramModel(ngrams, rejected)


def _compute_ratios_by_join(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute the ``ratio`` of each distinct ``text`` by cogrouping each URL bucket with all n-grams of its contexts."""
    urls = stage(urls)
    num_buckets = total_text_bytes(urls) // SLICE_BYTES + 1

    def assign_buckets() -> DataFrame:
        return urls.select(
            F.pmod(F.xxhash64("text"), F.lit(num_buckets)).alias("bucket"), "text"
        )

    def score_bucket(bucket_urls: pa.Table, ngrams: pa.Table) -> pa.Table:
        texts = bucket_urls["text"].combine_chunks()
        return pa.table(
            {
                "text": texts,
                "ratio": _compute_likelihood_ratios(*_build_char_models(ngrams), texts),
            }
        )

    partitioned = assign_buckets().repartition("bucket").sortWithinPartitions("bucket")
    contexts = map_slices(
        partitioned, _extract_bucket_contexts, "bucket bigint, context bigint"
    ).distinct()
    ngrams = contexts.join(
        counts.withColumn("context", F.shiftright("gram", 8)), "context"
    ).drop("context")
    return (
        assign_buckets()
        .groupBy("bucket")
        .cogroup(ngrams.groupBy("bucket"))
        .applyInArrow(score_bucket, "text string, ratio double")
    )


def _extract_bucket_contexts(rows: pa.RecordBatch) -> Columns:
    ngrams, url_offsets = extract_char_ngrams(rows["text"])
    buckets = rows["bucket"].to_numpy()
    run_offsets = find_run_offsets(buckets)
    contexts = [
        pd.unique(chunk.reshape(-1))
        for chunk in np.split(ngrams >> 8, url_offsets[run_offsets[1:-1]], axis=1)
    ]
    return np.repeat(
        buckets[run_offsets[:-1]], list(map(len, contexts))
    ), np.concatenate(contexts)


def _count_ngrams(rows: pa.RecordBatch) -> Columns:
    ngrams, offsets = extract_char_ngrams(rows["text"])
    is_rejected = np.repeat(
        rows["rejected"].to_numpy(zero_copy_only=False), np.diff(offsets)
    )
    codes, unique_ngrams = pd.factorize(ngrams.reshape(-1))
    rejected_codes = codes.reshape(ngrams.shape)[:, is_rejected].reshape(-1)
    return (
        unique_ngrams,
        np.bincount(codes),
        np.bincount(rejected_codes, minlength=len(unique_ngrams)),
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    matches = (
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (len(str(rule)), len(rule.host), rule.verdict),
            reverse=True,
        )
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
