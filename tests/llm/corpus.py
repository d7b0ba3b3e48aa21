"""Builders for test documents. All texts are synthetic, generated from random syllables."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.fleet import make_dataframe

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "vé",
    "on",
    "dri",
    "pa",
    "zu",
    "ñe",
    "bor",
    "el",
    "qui",
    "st",
]
# Column names the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "row",
    "row_key",
    "words",
    "score",
    "kept",
    "block",
    "group",
    "weight",
    "values",
    "count",
    "digest",
    "host",
    "ids",
)

Row = tuple[int | None, str | None]


def words(chance: random.Random, count: int) -> list[str]:
    return [
        "".join(chance.choices(SYLLABLES, k=chance.randint(1, 4))) for _ in range(count)
    ]


def prose(chance: random.Random, count: int) -> str:
    """Generate ``count`` random words, grouped into sentences."""
    tokens = [
        word + ("." if chance.random() < 0.1 else "") for word in words(chance, count)
    ]
    return " ".join(
        word.capitalize() if prev.endswith(".") else word
        for prev, word in zip([".", *tokens], tokens)
    )


def apply_random_edits(chance: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split()
    for index in chance.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{chance.randrange(10**6)}"
    return " ".join(tokens)


def split(text: str | None, lower_case: bool = False) -> list[bytes]:
    """Split text on ASCII whitespace. Lowercasing only affects A-Z."""
    encoded = (text or "").encode()
    return (encoded.lower() if lower_case else encoded).split()


def make_edge_case_rows() -> list[Row]:
    """Build rows covering null IDs and texts, blank and very long texts, duplicates, and one ID with two texts."""
    rng = random.Random(1)
    duplicate_text = prose(rng, 60)
    null_id_text = prose(rng, 60)
    long_text = prose(rng, 120_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f"),
        (4, "one"),
        (5, "ONE"),
        (6, "x" * 700_000),
        (7, long_text),
        (8, long_text + " end"),
        (9, duplicate_text),
        (9, duplicate_text),
        (10, duplicate_text.upper()),
        (11, prose(rng, 40)),
        (11, prose(rng, 40)),
        (None, null_id_text),
        (None, None),
        (-12, null_id_text),
        (2**63 - 1, "nul\0 no break \U0001f600   wide"),
    ]


def make_documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a documents DataFrame with an extra column for each name in ``CLASHING_NAMES``."""
    return make_dataframe(spark, rows, "doc_id bigint, text string").withColumns(
        {name: F.lit(name) for name in CLASHING_NAMES}
    )


def run_documents_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).to_arrow_table()


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Arrow", "Pandas"))
