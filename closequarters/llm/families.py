"""Cluster exact and near duplicates using only MinHash LSH bands, so that no text is shuffled.

Each text is labeled with its most frequent band key. A second pass propagates the labels through all bands.
This captures duplicates whose edits changed that band, without merging long chains of dissimilar texts.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closequarters.llm.batches import Columns, map_slices
from closequarters.llm.words import TokenizedTexts, mix64, generate_hash_multipliers
from closequarters.sources.workspace import stage

# Two texts with a trigram Jaccard similarity of 0.8 share no band with probability 2e-4.
BANDS, BAND_HASHES = 16, 4
MAX_BROADCAST_ROWS = 1_000_000


class DuplicateClusters:
    """Duplicate clusters across named tables, each of which must have a non-null ``text`` column."""

    def __init__(self, separators: bytes, **tables: DataFrame) -> None:
        self._names = list(tables)
        tagged_tables = (
            docs.select("text", F.lit(name).alias("table"))
            for name, docs in tables.items()
        )
        band_keys = map_slices(
            reduce(DataFrame.union, tagged_tables).withColumn(
                "text_hash", F.xxhash64("text")
            ),
            lambda batch: _band_keys(batch, separators),
            "text_hash bigint, table string, keys array<bigint>",
        )
        counts_per_table = (
            F.count_if(F.col("table") == name).alias(name) for name in tables
        )
        texts = stage(band_keys.groupBy("text_hash", "keys").agg(*counts_per_table))
        members = stage(
            texts.drop("keys")
            .join(_cluster_near_duplicates(texts), "text_hash", "left")
            .withColumn("family", F.coalesce("family", "text_hash"))
        )
        cluster_sizes = members.groupBy("family").agg(
            *(F.sum(name).alias(name) for name in tables)
        )
        duplicate_clusters = _stage_lookup_table(
            cluster_sizes.filter(F.array_max(F.array(*tables)) > 1)
        )
        self._sizes = _stage_lookup_table(
            members.select("text_hash", "family")
            .join(duplicate_clusters, "family")
            .drop("family")
        )

    def with_sizes(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``text`` and its cluster's row count (at least 1) per table, in columns named by table."""
        joined_df = docs.select("text", F.xxhash64("text").alias("text_hash")).join(
            self._sizes, "text_hash", "left"
        )
        return joined_df.select(
            "text", *(F.greatest(name, F.lit(1)).alias(name) for name in self._names)
        )


def _band_keys(batch: pa.RecordBatch, separators: bytes) -> Columns:
    """Compute the MinHash band keys of each text. All texts without words get the same keys."""
    words = TokenizedTexts(batch["text"], lower_case=True, separators=separators)
    trigrams = words.run_hashes(3)
    has_words = words.counts > 0
    starts = words.bounds[:-1][has_words]
    keys = np.zeros((len(batch), BANDS), np.uint64)
    minhashes = np.stack(
        [
            np.minimum.reduceat(trigrams * multiplier, starts)
            for multiplier in generate_hash_multipliers(BANDS * BAND_HASHES)
        ]
    )
    keys[has_words] = (
        mix64(minhashes).reshape(BANDS, BAND_HASHES, len(starts)).sum(axis=1).T
    )
    key_lists = pa.ListArray.from_arrays(
        np.arange(len(batch) + 1) * BANDS, keys.reshape(-1).view(np.int64)
    )
    return batch["text_hash"], batch["table"], key_lists


def _cluster_near_duplicates(texts: DataFrame) -> DataFrame:
    """Assign a cluster ID (``family``) to each ``text_hash`` that shares a band with another text."""
    bands = texts.select("text_hash", F.explode("keys").alias("key"))
    max_label = F.max("name").alias("name")
    shared_keys = _stage_lookup_table(bands.groupBy("key").count().filter("count > 1"))
    edges = stage(bands.join(shared_keys, "key"))
    text_labels = (
        edges.withColumn("name", F.struct("count", "key"))
        .groupBy("text_hash")
        .agg(max_label)
    )
    band_labels = _stage_lookup_table(
        edges.join(text_labels, "text_hash").groupBy("key").agg(max_label)
    )
    return (
        edges.join(band_labels, "key")
        .groupBy("text_hash")
        .agg(max_label)
        .selectExpr("text_hash", "name.key as family")
    )


def _stage_lookup_table(df: DataFrame) -> DataFrame:
    staged_df = stage(df)
    return (
        F.broadcast(staged_df) if staged_df.count() <= MAX_BROADCAST_ROWS else staged_df
    )
