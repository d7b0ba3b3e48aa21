"""Build packed training sequences from raw documents: filter by quality, deduplicate, decontaminate, pack.

Each stage takes a Spark session, the previous stage's output and the directory of the input tables.
All but the last return full document rows, preserving extra columns. The first stage drops documents
with no words, and the second deduplicates identical rows.
"""

import json
from argparse import ArgumentParser
from collections.abc import Callable
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from closequarters.llm.decontamination import drop_contaminated
from closequarters.llm.documents import read_table
from closequarters.llm.exact_duplicates import drop_exact_duplicates
from closequarters.llm.near_duplicates import drop_near_duplicates
from closequarters.llm.quality import keep_good_documents
from closequarters.llm.queries import pack_for_training
from closequarters.sources.files import SharedPath
from closequarters.sources.workspace import new_temp_path, staging_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on weak labels."""
    return keep_good_documents(docs)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per distinct text."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of near-duplicates."""
    return drop_near_duplicates(docs, similarity=0.8, shingle_words=5)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token IDs and positions in the packed training sequences."""
    return pack_for_training(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Outputs stay in shared storage until the application exits."""
    work_dir = new_temp_path(spark, "corpus")
    try:
        return run_or_resume(spark, sf_dir, work_dir)
    finally:
        SharedPath(spark, work_dir).remove_at_exit()


def run_or_resume(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """Run the pipeline, checkpointing each stage as Parquet in ``work_dir`` and skipping completed stages.

    A work directory supports one run at a time and assumes unchanged inputs. Reuse with another ``data_dir`` fails.
    """
    docs = read_table(spark, data_dir, "documents")
    for name, apply_stage in STAGES:
        docs = _load_or_compute(
            spark,
            data_dir,
            f"{work_dir}/{name}",
            partial(apply_stage, spark, docs, data_dir),
        )
    return docs


def _load_or_compute(
    spark: SparkSession, data_dir: str, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a stage's committed output, computing it first if needed.

    Each attempt writes a new subdirectory, deletes its staged tables and commits by publishing ``finished.json``.
    """
    manifest_path = SharedPath(spark, f"{folder}/finished.json")
    if not manifest_path.exists():
        attempt_id = uuid4().hex
        with staging_scope():
            compute().write.parquet(f"{folder}/{attempt_id}")
        manifest_path.publish_text(
            json.dumps({"data_dir": data_dir, "result": attempt_id})
        )
    manifest = json.loads(manifest_path.read_text())
    if manifest["data_dir"] != data_dir:
        raise ValueError(
            f"{folder} holds results for {manifest['data_dir']}. Take a new work folder."
        )
    return spark.read.parquet(f"{folder}/{manifest['result']}")


def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="folder of the tables documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces"
    )
    parser.add_argument(
        "--work-dir",
        help="folder that keeps each stage's result, so that a stopped run can resume",
    )
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    job = partial(run_or_resume, work_dir=args.work_dir) if args.work_dir else run
    job(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
