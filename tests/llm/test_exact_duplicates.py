"""Tests for the cuckoo filter, the text index and exact deduplication."""

from hashlib import sha256

from closequarters.llm import queries
from closequarters.llm.cuckoo import MIN_BUCKETS, CuckooFilter
from closequarters.llm.definitions import EXACT_DUPLICATES_SQL
from closequarters.llm.exact_duplicates import (
    TextIndex,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from tests.comparison import assert_same_rows, sorted_column_values, to_records
from tests.llm.corpus import run_documents_sql, make_documents, make_edge_case_rows


def digest(text):
    return sha256((text or "").encode().lower())


def test_cuckoo_filter_supports_deletes_without_false_negatives():
    digests = [digest(str(i)).digest() for i in range(20_000)]
    assert not all(map(CuckooFilter().insert, digests))
    cuckoo_filter = CuckooFilter.holding(digests[:10_000], MIN_BUCKETS)
    assert cuckoo_filter.nests == 4096
    for key in digests[:5000]:
        cuckoo_filter.delete(key)
    deserialized = CuckooFilter(bytes(cuckoo_filter))
    assert all(key in deserialized for key in digests[5000:10_000])
    assert sum(key in deserialized for key in digests[:5000] + digests[10_000:]) < 5


def test_groups_edge_case_rows_by_lowercased_text(spark):
    rows = [*make_edge_case_rows(), (20, "É"), (21, "é"), (22, "one ")]
    expected = []
    for doc_id, text in rows:
        group = [
            other_id
            for other_id, other_text in rows
            if digest(other_text).digest() == digest(text).digest()
        ]
        keep_id = max(other_id for other_id in group if other_id is not None)
        dedup_fields = {
            "keep_id": keep_id,
            "group_size": len(group),
            "kept": doc_id == keep_id,
        }
        expected.append(
            {"doc_id": doc_id, **dedup_fields, "text_sha256": digest(text).hexdigest()}
        )
    assert_same_rows(
        mark_exact_duplicates(make_documents(spark, rows)).drop("row_key"), expected
    )


def test_query_matches_sql_definition(spark, sample_dir):
    assert_same_rows(
        queries.exact_duplicates(spark, sample_dir),
        run_documents_sql(EXACT_DUPLICATES_SQL, sample_dir),
    )


def test_keeps_one_row_per_text_with_all_columns(spark):
    docs = make_documents(
        spark,
        [
            (1, "a"),
            (2, "A"),
            (2, "A"),
            (2, "a"),
            (None, "b"),
            (None, "b"),
            (3, None),
            (4, ""),
        ],
    )
    deduplicated = drop_exact_duplicates(
        docs.selectExpr("*", "map('k', doc_id) as tags")
    )
    assert deduplicated.columns == [*docs.columns, "tags"]
    assert sorted_column_values(deduplicated, "doc_id") == [None, 2, 4]
    assert drop_exact_duplicates(docs.limit(0)).isEmpty()


def test_counts_are_exact_despite_false_positives_and_skew(spark):
    # Enough texts to overflow every filter several times and cause some false positives.
    docs = spark.range(150_000).selectExpr(
        "id as doc_id", "if(id % 3 = 0, 'flood', string(id)) as text"
    )
    sizes = (
        TextIndex.of(docs)
        .entries.groupBy("group_size")
        .agg({"keep_id": "max", "*": "count"})
    )
    assert sorted(sizes.select("group_size", "count(1)", "max(keep_id)").collect()) == [
        (1, 100_000, 149_999),
        (50_000, 1, 149_997),
    ]


def test_saved_index_supports_insert_delete_and_resize(spark, tmp_path):
    def lookup_keep_ids(index):
        probes = make_documents(
            spark, enumerate(["A", "b", "c", "never", None, "long 7" * 100])
        )
        return {
            row["doc_id"]: row["keep_id"]
            for row in to_records(index.lookup(probes))
            if row["indexed"]
        }

    index_v1 = TextIndex.of(
        make_documents(spark, [(10, "a"), (11, "b"), (12, "")]), bucket_bytes=1000
    ).save(f"{tmp_path}/1")
    assert lookup_keep_ids(index_v1) == {0: 10, 1: 11, 4: 12}
    digests_to_delete = [
        (digest("b").hexdigest(),),
        (digest("never").hexdigest(),),
        (None,),
        ("no digest",),
    ]
    index_v2 = index_v1.delete(
        spark.createDataFrame(digests_to_delete, "text_sha256 string")
    )
    index_v2 = index_v2.insert(make_documents(spark, [(13, "A"), (14, "c")])).save(
        f"{tmp_path}/2"
    )
    assert (
        lookup_keep_ids(index_v2) == {0: 13, 2: 14, 4: 12}
        and index_v2.buckets == index_v1.buckets
    )
    index_v3 = index_v2.insert(
        make_documents(
            spark, [(5, "B"), *((100 + i, f"long {i}" * 100) for i in range(900))]
        )
    )
    assert (
        lookup_keep_ids(index_v3) == {0: 13, 1: 5, 2: 14, 4: 12, 5: 107}
        and index_v3.buckets > 2 * index_v2.buckets
    )
