"""Ordered, stateful scans for the few steps where each row's result depends on earlier results."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 10_000

Scan = Callable[[Iterator[tuple]], Iterable[tuple]]


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    scan_fn: Scan,
    schema: str,
) -> DataFrame:
    """Apply ``scan_fn`` to each group's ``value_cols``, passed as tuples in ascending order.

    The result has the key columns followed by the yielded tuples, typed by ``schema``. Spark handles
    the shuffle and sort, and rows are streamed in Arrow batches, so a group is only held in memory
    if ``scan_fn`` materializes it.
    """
    key_count = len(keys)
    output_schema = StructType(
        [df.schema[key] for key in keys] + StructType.fromDDL(schema).fields
    )
    arrow_schema = to_arrow_schema(output_schema)

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keyed_rows = chain.from_iterable(
            zip(
                _as_tuples(batch.columns[:key_count]),
                _as_tuples(batch.columns[key_count:]),
            )
            for batch in batches
        )
        results = (
            key + result
            for key, group in groupby(keyed_rows, itemgetter(0))
            for result in scan_fn(map(itemgetter(1), group))
        )
        for chunk in batched(results, ROWS_PER_BATCH):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return partition_and_sort_groups(df, keys, value_cols).mapInArrow(
        scan_partition, output_schema
    )


def partition_and_sort_groups(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Select the keys and values, repartition by key and sort so each group is contiguous and ascending."""
    return (
        df.select(*keys, *value_cols)
        .repartition(*keys)
        .sortWithinPartitions(*keys, *value_cols)
    )


def _as_tuples(columns: list[pa.Array]) -> Iterator[tuple]:
    # Converting through NumPy is much faster, but would turn numeric nulls into NaN.
    return zip(
        *(
            (
                col.to_pylist()
                if col.null_count
                else col.to_numpy(zero_copy_only=False).tolist()
            )
            for col in columns
        )
    )
