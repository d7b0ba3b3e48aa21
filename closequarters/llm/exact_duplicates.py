"""Exact deduplication backed by a text index that supports inserts, deletes and persistence.

The index is a DataFrame partitioned by digest into buckets of a few megabytes. Each bucket has a cuckoo
filter of its digests and one entry per distinct text. A filter miss guarantees that a digest is new.
A hit may be a false positive, so it is verified against the bucket's content.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby
from math import ceil
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closequarters.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_slices,
    slice_batches,
)
from closequarters.llm.cuckoo import CuckooFilter
from closequarters.llm.documents import (
    ROW_KEY_SCHEMA,
    select_id_and_text,
    select_key_and_text,
    select_one_row_per_key,
    total_text_bytes,
)
from closequarters.sources.workspace import stage

BUCKET_BYTES = 2 << 20
COMBINER_BYTES = 8 << 20
ENTRY_SCHEMA = "digest binary, content binary, keep_id bigint, group_size bigint"
ENTRY_COLUMNS = ["digest", "content", "keep_id", "group_size"]
# Each bucket is stored as a header row with its filter and size, plus one row per entry.
INDEX_SCHEMA = f"bucket bigint, slots binary, content_bytes bigint, {ENTRY_SCHEMA}"
# Operations, in the order they are applied to a bucket.
LOAD, INSERT, DELETE = range(3)


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group rows by text and mark the row with the largest ID in each group as kept.

    Texts are compared after ASCII lowercasing, and null text is treated as empty. Returns one row per input
    row with ``doc_id``, ``keep_id``, ``group_size`` (row count), ``kept``, ``text_sha256`` (of the lowercased
    text) and ``row_key``. Identical rows each count toward the group size and get the same result.
    A null ID is kept only if its group has no non-null ID.
    """
    groups = stage(TextIndex.of(docs).entries.drop("content"))
    digests = map_slices(
        select_key_and_text(docs),
        lambda batch: (batch["row_key"], _compute_digests(_normalize_texts(batch))),
        f"{ROW_KEY_SCHEMA}, digest binary",
    )
    is_kept = F.col("row_key.doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return digests.join(groups, "digest").select(
        "row_key.doc_id",
        "keep_id",
        "group_size",
        is_kept,
        F.lower(F.hex("digest")).alias("text_sha256"),
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one full row per distinct text, as selected by ``mark_exact_duplicates``."""
    keys_to_keep = (
        mark_exact_duplicates(docs)
        .filter("kept")
        .groupBy("text_sha256")
        .agg(F.min("row_key").alias("row_key"))
    )
    return select_one_row_per_key(docs, keys_to_keep)


@dataclass(frozen=True)
class TextIndex:
    """Immutable index of the distinct texts in a corpus.

    Updates are lazy and return a new index. Call ``save`` on a frequently used index to avoid recomputing it.
    """

    rows: DataFrame
    buckets: int
    # Upper bound on the total size of the indexed texts.
    content_bytes: int
    bucket_bytes: int = BUCKET_BYTES

    @classmethod
    def of(cls, docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> "TextIndex":
        empty_df = docs.sparkSession.createDataFrame([], INDEX_SCHEMA).limit(0)
        return cls(empty_df, 0, 0, bucket_bytes).insert(docs)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, bucket_bytes: int = BUCKET_BYTES
    ) -> "TextIndex":
        index_df = spark.read.schema(f"{INDEX_SCHEMA}, buckets bigint").parquet(path)
        num_buckets, content_bytes = index_df.agg(
            F.max("buckets"), F.sum("content_bytes")
        ).first()
        return cls(
            index_df.drop("buckets"), num_buckets or 1, content_bytes or 0, bucket_bytes
        )

    def save(self, path: str) -> "TextIndex":
        """Write the index to ``path``, which must not already exist, and return the reloaded index."""
        self.rows.withColumn(
            "buckets", F.lit(self.buckets).cast("bigint")
        ).write.parquet(path)
        return self.load(self.rows.sparkSession, path, self.bucket_bytes)

    @property
    def entries(self) -> DataFrame:
        """One row per indexed text, with ``digest``, ``content``, ``keep_id`` (the largest ID) and ``group_size``."""
        return self.rows.filter(F.col("digest").isNotNull()).select(ENTRY_COLUMNS)

    def insert(self, docs: DataFrame) -> "TextIndex":
        """Add documents, rehashing into more buckets if the current ones would exceed twice their target size."""
        new_entries = map_batches(
            select_id_and_text(docs), _combine_partition, ENTRY_SCHEMA
        )
        content_bytes = self.content_bytes + total_text_bytes(docs)
        required_buckets = max(
            ceil(content_bytes / self.bucket_bytes),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        if required_buckets <= 2 * self.buckets:
            return TextIndex(
                self.rows, self.buckets, content_bytes, self.bucket_bytes
            )._changed(new_entries, INSERT)
        resized_index = TextIndex(
            self.rows.limit(0), required_buckets, content_bytes, self.bucket_bytes
        )
        return resized_index._changed(new_entries.union(self.entries), INSERT)

    def delete(self, digests: DataFrame) -> "TextIndex":
        """Delete entries by ``text_sha256``. Nulls and digests that are not in the index are ignored."""
        valid_digests = digests.filter(
            F.col("text_sha256").rlike(r"\A[0-9a-fA-F]{64}\z")
        )
        return self._changed(
            valid_digests.select(F.unhex("text_sha256").alias("digest")).distinct(),
            DELETE,
        )

    def lookup(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, whether its text is ``indexed``, and the matching entry's ``keep_id``, if any."""
        probes = map_slices(
            select_id_and_text(docs),
            lambda batch: (
                batch["doc_id"],
                content := _normalize_texts(batch),
                _compute_digests(content),
            ),
            "doc_id bigint, content binary, digest binary",
        )
        digests = (
            probes.select("digest")
            .distinct()
            .withColumn("bucket", self._bucket_of_digest())
        )
        filters = self.rows.filter(F.col("slots").isNotNull()).select("bucket", "slots")
        hits = (
            digests.groupBy("bucket")
            .cogroup(filters.groupBy("bucket"))
            .applyInArrow(_probe_filters, "digest binary")
        )
        joined_df = probes.join(
            self.entries.join(hits, "digest", "left_semi"),
            ["digest", "content"],
            "left",
        )
        return joined_df.select(
            "doc_id", F.col("group_size").isNotNull().alias("indexed"), "keep_id"
        )

    def _bucket_of_digest(self) -> Column:
        return (
            F.conv(F.hex(F.substring("digest", 1, 6)), 16, 10).cast("bigint")
            % self.buckets
        )

    def _changed(self, changes: DataFrame, operation: int) -> "TextIndex":
        changes = changes.withColumns(
            {"bucket": self._bucket_of_digest(), "step": F.lit(operation)}
        )
        rows = self.rows.withColumn("step", F.lit(LOAD)).unionByName(
            changes, allowMissingColumns=True
        )
        sorted_rows = rows.repartition("bucket").sortWithinPartitions("bucket", "step")
        updated_rows = map_batches(
            sorted_rows.select("bucket", "step", "slots", *ENTRY_COLUMNS),
            _update_buckets,
            INDEX_SCHEMA,
        )
        return TextIndex(
            updated_rows, self.buckets, self.content_bytes, self.bucket_bytes
        )


def _normalize_texts(batch: pa.RecordBatch) -> list[bytes]:
    return pc.ascii_lower(batch["text"]).cast(pa.binary()).to_pylist()


def _compute_digests(contents: list[bytes]) -> list[bytes]:
    return [sha256(content).digest() for content in contents]


def _probe_filters(probes: pa.Table, filters: pa.Table) -> pa.Table:
    cuckoo_filter = CuckooFilter(*filters["slots"].to_pylist())
    return pa.table(
        {
            "digest": pa.array(
                [
                    digest
                    for digest in probes["digest"].to_pylist()
                    if digest in cuckoo_filter
                ],
                pa.binary(),
            )
        }
    )


@dataclass(slots=True)
class _Entry:
    digest: bytes
    content: bytes
    keep_id: int | None
    group_size: int

    def absorb(self, keep_id: int | None, group_size: int) -> None:
        self.group_size += group_size
        if self.keep_id is None or (keep_id is not None and keep_id > self.keep_id):
            self.keep_id = keep_id


def _entries_to_columns(entries: Iterable[_Entry]) -> list[list]:
    entries = list(entries)
    return [[getattr(entry, name) for entry in entries] for name in ENTRY_COLUMNS]


def _combine_partition(batches: Batches) -> Iterator[Columns]:
    """Pre-aggregate a partition's rows into index entries (map-side combine).

    A text that keeps recurring is buffered across batches and emitted as a single row.
    """
    recurring: dict[bytes, _Entry] = {}
    for batch in slice_batches(batches, COMBINER_BYTES):
        seen, recurring = recurring, {}
        contents = _normalize_texts(batch)
        for doc_id, content, digest in zip(
            batch["doc_id"].to_pylist(), contents, _compute_digests(contents)
        ):
            if digest in seen and seen[digest].content == content:
                recurring[digest] = seen[digest]
                seen[digest].absorb(doc_id, 1)
            elif (
                seen.setdefault(digest, entry := _Entry(digest, content, doc_id, 1))
                is not entry
            ):
                yield _entries_to_columns([entry])
        yield _entries_to_columns(
            entry for digest, entry in seen.items() if digest not in recurring
        )
    yield _entries_to_columns(recurring.values())


def _update_buckets(batches: Batches) -> Iterator[Columns]:
    """Apply the changes to each bucket of a partition, keeping one bucket in memory at a time."""
    chunks = (
        chunk
        for batch in batches
        for chunk in pa.Table.from_batches([batch]).to_batches(max_chunksize=256)
    )
    rows = (
        row
        for chunk in chunks
        for row in zip(*(column.to_pylist() for column in chunk.columns))
    )
    for bucket_id, bucket_rows in groupby(rows, itemgetter(0)):
        bucket = _Bucket()
        for operation, operation_rows in groupby(bucket_rows, itemgetter(1)):
            if operation == LOAD:
                bucket.load(
                    (slots, _Entry(*fields)) for _, _, slots, *fields in operation_rows
                )
            elif operation == INSERT:
                bucket.insert(_Entry(*fields) for _, _, _, *fields in operation_rows)
            else:
                bucket.delete(digest for _, _, _, digest, *_ in operation_rows)
        content_bytes = sum(len(entry.content) for entry in bucket.entries)
        nulls = [None] * len(bucket.entries)
        entry_columns = (
            [None, *column] for column in _entries_to_columns(bucket.entries)
        )
        yield [bucket_id] * (len(nulls) + 1), [bytes(bucket.live), *nulls], [
            content_bytes,
            *nulls,
        ], *entry_columns


class _Bucket:
    """The entries of one bucket, with a cuckoo filter for fast membership checks."""

    def __init__(self) -> None:
        self.live = CuckooFilter()
        self.entries: list[_Entry] = []

    def load(self, stored_rows: Iterable[tuple[bytes | None, _Entry]]) -> None:
        for slots, entry in stored_rows:
            if slots is None:
                self.entries.append(entry)
            else:
                self.live = CuckooFilter(slots)

    def insert(self, new_entries: Iterable[_Entry]) -> None:
        hits: dict[bytes, _Entry] = {}
        for new_entry in new_entries:
            if new_entry.digest not in self.live:
                self._add(new_entry)
            elif (
                hit := hits.setdefault(new_entry.content, new_entry)
            ) is not new_entry:
                hit.absorb(new_entry.keep_id, new_entry.group_size)
        candidate_digests = {hit.digest for hit in hits.values()}
        for entry in self.entries:
            if entry.digest in candidate_digests and (
                hit := hits.pop(entry.content, None)
            ):
                entry.absorb(hit.keep_id, hit.group_size)
        for false_positive in hits.values():
            self._add(false_positive)

    def delete(self, digests: Iterable[bytes]) -> None:
        hits = {digest for digest in digests if digest in self.live}
        for entry in self.entries:
            if entry.digest in hits:
                self.live.delete(entry.digest)
        self.entries = [entry for entry in self.entries if entry.digest not in hits]

    def _add(self, entry: _Entry) -> None:
        self.entries.append(entry)
        if not self.live.insert(entry.digest):
            self.live = CuckooFilter.holding(
                [stored.digest for stored in self.entries], 2 * self.live.nests
            )
