"""Daily report files: CSV with a header line and 26 raw fields, mapped to columns by position.

Spark's CSV source drops lines consisting of tabs or control characters, treats the first remaining line as
the header, and fails on lines with too many fields. The files are therefore read as text, which is still
splittable, and this module parses each line into the declared columns.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from closequarters.functions.columns import evaluate_once
from closequarters.sources.dataset import RAW_COLUMNS
from closequarters.sources.files import SharedPath

LINES_PER_PART = 1_000_000

# Matches a field and its trailing comma. Quoted fields escape quotes by doubling them; backslashes are literal.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def read_report_files(
    spark: SparkSession, path: str, in_parts: bool = False
) -> DataFrame:
    """Read raw reports from a glob or directory, each with its source ``file_name``.

    Skips each file's first line and any lines containing only spaces. No other line is dropped or
    fails the read: short lines are padded with nulls and long lines are truncated. Set ``in_parts`` for a
    directory written by ``unpack_report_files``.
    """
    # If no partition directories exist, Spark would treat the partition columns as data columns.
    has_partitions = in_parts and any(
        name.startswith("file_name=") for name in SharedPath(spark, path).names()
    )
    return _scan_report_files(spark.read, path, has_partitions)


def watch_report_files(
    spark: SparkSession,
    path: str,
    in_parts: bool = False,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Read report files as a stream, processing each file once regardless of its age or redelivery."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
        fileNameOnly=not in_parts,
    )
    return _scan_report_files(reader, path, in_parts)


def unpack_report_files(
    lines: DataFrame, output_dir: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write the files stored as ``file_name``, ``line_no`` and ``line_text`` rows to a new directory.

    To avoid writing a large file in a single task, each file becomes a ``file_name=<name>`` directory of
    part files. The first line is dropped, so no part file has a header.
    """
    (
        lines.filter("line_no > 1")
        .withColumn("part", F.floor(F.col("line_no") / lines_per_part))
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "line_no")
        .drop("line_no")
        .write.partitionBy("file_name", "part")
        .text(output_dir)
    )


def _scan_report_files(
    reader: DataFrameReader | DataStreamReader, path: str, in_parts: bool
) -> DataFrame:
    if in_parts:
        lines = reader.schema("value string, file_name string, part bigint").text(
            path, lineSep="\n"
        )
    else:
        lines = _skip_stream_headers(reader.schema("value string").text(path))
    return (
        lines.filter(F.trim("value") != "")
        .select("file_name", evaluate_once(fields=_fields(F.col("value"))))
        .selectExpr(
            "file_name",
            *(
                f"nullif(get(fields, {index}), '') as {name}"
                for index, name in enumerate(RAW_COLUMNS)
            ),
        )
    )


def _skip_stream_headers(lines: DataFrame) -> DataFrame:
    """Drop header lines with ``mapInArrow``, since streaming DataFrames have no row position expression."""
    first_split_id_expr = "if(_metadata.file_block_start = 0, xxhash64(_metadata.file_path), 0) as opening"
    with_headers = lines.selectExpr("_metadata.file_name", "value", first_split_id_expr)
    # The file name is percent-encoded. Escape literal plus signs so that they are not decoded as spaces.
    return with_headers.mapInArrow(
        _drop_header_lines, "file_name string, value string"
    ).selectExpr("url_decode(replace(file_name, '+', '%2B')) as file_name", "value")


def _drop_header_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the first line of each file, relying on a task reading each split in order.

    ``opening`` holds the file path hash for rows in a file's first split, and 0 for all other rows.
    """
    previous_id = 0
    for batch in filter(len, batches):
        first_split_ids = batch["opening"].to_numpy()
        is_header = (first_split_ids != 0) & (
            first_split_ids != np.append(previous_id, first_split_ids[:-1])
        )
        previous_id = first_split_ids[-1]
        yield batch.drop_columns("opening").filter(~is_header)


def _fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN)
    )
    split_fields = F.split(line, ",", len(RAW_COLUMNS) + 1)
    return F.when(
        line.contains('"'),
        F.transform(F.slice(regex_fields, 1, len(RAW_COLUMNS)), unquote),
    ).otherwise(split_fields)
