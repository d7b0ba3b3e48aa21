"""Sinks for result files and plain Parquet tables. Timestamps are always written in UTC."""

from collections.abc import Iterable, Sequence
from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closequarters.sources.files import SharedPath

_UTC_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Overwrite a directory with CSV part files with headers. Reading them in name order preserves row order.

    Empty strings are written as ``""`` and nulls as empty fields, so the two remain distinguishable.
    """
    _check_replaceable(df.sparkSession, output_dir, "csv")
    df.write.options(**_UTC_TIMESTAMP_OPTIONS).csv(
        output_dir,
        mode="overwrite",
        header=True,
        escape='"',
        emptyValue='""',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_json(df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite a directory with JSON Lines files, including null fields, and read the written rows back."""
    _check_replaceable(df.sparkSession, output_dir, "json")
    df.write.options(**_UTC_TIMESTAMP_OPTIONS).json(
        output_dir, mode="overwrite", ignoreNullFields=False
    )
    return df.sparkSession.read.options(**_UTC_TIMESTAMP_OPTIONS).json(
        output_dir, df.schema, mode="FAILFAST"
    )


def _check_replaceable(spark: SparkSession, output_dir: str, extension: str) -> None:
    """Raise if the directory contains unrelated files, to prevent data loss from a mistyped output path."""
    for name in SharedPath(spark, output_dir).names():
        if not name.startswith(("_", ".")) and not fnmatch(name, f"part-*.{extension}"):
            raise FileExistsError(
                f"{output_dir} holds {name}, which is not earlier output, so it is not replaced"
            )


def overwrite_partitions(
    df: DataFrame, table_path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite.

    The write is idempotent, so it is safe for work that may be retried after an interruption.
    Each task writes one file per partition, so ``df`` should span few table partitions.
    """
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(table_path, mode="overwrite", partitionBy=list(partition_by))


def read_or_empty(
    spark: SparkSession, table_path: str, schema: str, partitions: Iterable[str] = ("",)
) -> DataFrame:
    """Read a Parquet table with columns in schema order, or return an empty DataFrame if it does not exist.

    Pass directory names in ``partitions`` to read only those partitions and avoid listing the others.
    """
    paths = [
        f"{table_path}/{name}"
        for name in partitions
        if SharedPath(spark, f"{table_path}/{name}").exists()
    ]
    if not paths:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", table_path)
        .parquet(*paths)
        .select(get_column_names(schema))
    )


def get_column_names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).names


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .limit(0)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
    )
