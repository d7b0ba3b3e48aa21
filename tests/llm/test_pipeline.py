"""Tests that each pipeline stage removes exactly the documents it targets."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from closequarters.llm.documents import TABLE_SCHEMAS
from closequarters.sources.workspace import stage
from tests.comparison import sorted_column_values
from tests.fleet import make_arrow_table
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    make_edge_case_rows,
    prose,
)


def write_data_folder(folder, **tables):
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, tmp_path):
    rng = random.Random(22)
    clean_rows = [(100 + i, prose(rng, 200)) for i in range(80)]
    benchmark_text = prose(rng, 30)
    # Synthetic texts, deliberately corrupted for this test.
    corrupted_rows = [
        (200 + i, prose(rng, 100).upper().replace(" ", "### ")) for i in range(10)
    ]
    injected_rows = [
        (99, clean_rows[0][1]),
        (301, apply_random_edits(rng, clean_rows[1][1], 2)),
        (302, f"{prose(rng, 90)} {benchmark_text}"),
    ]
    docs = make_documents(
        spark, [*make_edge_case_rows(), *clean_rows, *corrupted_rows, *injected_rows]
    )
    data_dir = write_data_folder(tmp_path, benchmark=[(1, benchmark_text)])

    remaining_ids = sorted_column_values(docs.select("doc_id"), "doc_id")
    expected_dtypes = docs.dtypes
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    removed_by_stage = (
        [None, 1, 2, 3, *range(200, 210)],
        [None, 4, 9, 99],
        [8, 301],
        [302],
    )
    for (_, apply_stage), removed_ids in zip(
        filter_stages, removed_by_stage, strict=True
    ):
        docs = stage(apply_stage(spark, docs, data_dir))
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert (
            sorted_column_values(docs.select("doc_id"), "doc_id") == remaining_ids
            and docs.dtypes == expected_dtypes
        )
    assert (
        sorted_column_values(pack(spark, docs, data_dir).filter("piece = 0"), "doc_id")
        == remaining_ids
    )


def test_interrupted_run_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    data_dir = write_data_folder(tmp_path, documents=[(i, "text") for i in range(4)])
    work_dir = str(tmp_path / "work")
    started_stages, scratch_files = [], []

    def make_drop_stage(doc_id):
        def apply_stage(spark, docs, sf_dir):
            started_stages.append(doc_id)
            staged = stage(docs.filter(docs.doc_id != doc_id))
            scratch_files.extend(staged.inputFiles())
            return (
                staged.filter("assert_true(doc_id < 3, 'stopped') is null")
                if started_stages == [0, 1]
                else staged
            )

        return f"without_{doc_id}", apply_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_drop_stage(0), make_drop_stage(1), make_drop_stage(2)],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_or_resume(spark, data_dir, work_dir)
    for _ in range(2):
        assert sorted_column_values(
            corpus_pipeline.run_or_resume(spark, data_dir, work_dir), "doc_id"
        ) == [3]
    assert started_stages == [0, 1, 1, 2]
    assert scratch_files and not any(
        Path(urlparse(file).path).exists() for file in scratch_files
    )

    (tmp_path / "other").mkdir()
    with pytest.raises(ValueError, match="new work folder"):
        corpus_pipeline.run_or_resume(
            spark, write_data_folder(tmp_path / "other", documents=[]), work_dir
        )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    packed = corpus_pipeline.run(
        spark, write_data_folder(tmp_path, documents=[], benchmark=[])
    )
    assert packed.isEmpty() and "sequence_id" in packed.columns
