"""Helpers for reading documents, building row keys, and selecting bounded subsets of large tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in ``TABLE_SCHEMAS`` from ``data_dir``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), _text_or_empty().alias("text")
    )


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, used to decide how to partition work."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


ROW_KEY_SCHEMA = "row_key struct<doc_id: bigint, text_hash: bigint>"


def row_key() -> Column:
    """Build a composite join key from the ID and text hash to distinguish rows with null or duplicate IDs."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(_text_or_empty()).alias("text_hash")).alias(
        "row_key"
    )


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select ``row_key`` and ``text``, replacing null text with an empty string."""
    return docs.select(row_key(), _text_or_empty().alias("text"))


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` per ``row_key`` in ``keys``, choosing the minimum row among duplicates."""
    matched_rows = _to_keyed_structs(docs).join(
        keys.select("row_key"), "row_key", "left_semi"
    )
    min_row = (
        F.min_by("row", F.col("row").cast("string"))
        if _has_unorderable_types(docs)
        else F.min("row")
    )
    return matched_rows.groupBy("row_key").agg(min_row.alias("row")).select("row.*")


def drop_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``row_key`` is in ``keys``, preserving all columns."""
    return (
        _to_keyed_structs(docs)
        .join(keys.select("row_key"), "row_key", "left_anti")
        .select("row.*")
    )


def sample_texts(docs: DataFrame, row_count: int, sample_size: int) -> DataFrame:
    """Return a deterministic uniform sample of about ``sample_size`` texts, or all if ``row_count <= sample_size``."""
    texts = select_id_and_text(docs)
    if row_count <= sample_size:
        return texts
    return texts.filter(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(row_count)) < sample_size
    ).distinct()


def filter_most_frequent(df: DataFrame, count: Column, max_rows: int) -> DataFrame:
    """Filter by minimum ``count``, using the lowest power-of-two threshold that keeps at most ``max_rows`` rows."""
    bit_length = F.length(F.bin(count))
    min_bit_length, cumulative_rows = 0, 0
    for bits, row_count in sorted(
        df.groupBy(bit_length).count().collect(), reverse=True
    ):
        cumulative_rows += row_count
        if cumulative_rows > max_rows:
            min_bit_length = bits + 1
            break
    return df.filter(bit_length >= min_bit_length)


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def _to_keyed_structs(docs: DataFrame) -> DataFrame:
    return docs.select(row_key(), F.struct("*").alias("row"))


def _has_unorderable_types(docs: DataFrame) -> bool:
    """Check for map or variant types, which Spark cannot order unless they are cast to strings."""
    return any(
        type_name in docs.schema.simpleString() for type_name in ("map<", "variant")
    )
