"""Queries that run each operator on the tables in a data directory, using production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closequarters.llm.decontamination import flag_contaminated
from closequarters.llm.documents import read_table
from closequarters.llm.exact_duplicates import mark_exact_duplicates
from closequarters.llm.language_model import LanguageModel
from closequarters.llm.near_duplicates import find_near_duplicate_groups
from closequarters.llm.packing import pack_documents
from closequarters.llm.pseudonyms import pseudonymize
from closequarters.llm.quality import ACCEPTANCE_THRESHOLD, QualityModel
from closequarters.llm.repeated_passages import remove_repeated_passages
from closequarters.llm.toxicity import ToxicityModel
from closequarters.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls

PSEUDONYM_KEY_SETTING = "spark.closequarters.pseudonymSecret"
# For sample data only: this key is public, so anyone can reverse the pseudonyms it produces.
DEMO_KEY = "closequarters demonstration"
URL_RULES = (
    UrlRule("net", "/", BLOCK),
    UrlRule("example.net", "/en/", ALLOW),
    UrlRule("example.com", "/de/", BLOCK),
    UrlRule("org", "/fr/", ALLOW),
)
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard similarity threshold of 0.85."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), similarity=0.85
    ).drop("row_key")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document, using the key configured under ``PSEUDONYM_KEY_SETTING``."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, DEMO_KEY)
    return pseudonymize(read_table(spark, data_dir, "documents"), key)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity. A third of the labels are held out; the rest supply toxic examples and the prior."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    labels = read_table(spark, data_dir, "labels").filter(
        ~held_out & F.col("toxic").isin(0, 1)
    )
    prior = (
        labels.filter(F.col("doc_id").isNotNull()).agg(F.avg("toxic")).first()[0] or 0.0
    )
    model = ToxicityModel.fit(
        docs.join(labels.filter("toxic = 1"), "doc_id", "left_semi"), docs, prior
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    scored = LanguageModel.fit(docs.filter(~held_out)).score(docs)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weakly supervised quality score and whether it meets the acceptance threshold."""
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", QualityModel.fit(docs).score().alias("score"))
    return scored.withColumn("kept", F.col("score") >= ACCEPTANCE_THRESHOLD)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents, returning word counts and a digest of each remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window_words=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 1,024-token sequences and a checksum of its token ids."""
    chunks = pack_for_training(read_table(spark, data_dir, "documents"))
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents using the production tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(docs, tokenizer_path, EOS_TOKEN_ID, sequence_tokens=1024)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
