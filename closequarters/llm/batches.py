"""Running NumPy code on the Arrow batches of a DataFrame, a few megabytes of text at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The arrays made from so much text fit a processor's cache. A longer text is a slice of its own.
SLICE_BYTES = 1 << 19

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]


def map_batches(
    frame: DataFrame, transform: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``transform`` over the batches of each partition. It yields lists of columns, typed by ``schema``."""
    result_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_schema(result_type)

    def transform_partition(batches: Batches) -> Batches:
        return (
            pa.record_batch(list(columns), schema=arrow_type)
            for columns in transform(batches)
        )

    return frame.mapInArrow(transform_partition, result_type)


def map_slices(
    frame: DataFrame, transform: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Run ``transform`` on each slice of a frame that has a ``text`` column."""
    return map_batches(
        frame, lambda batches: map(transform, slice_batches(batches)), schema
    )


def map_text_to_double(
    compute: Callable[[pa.Array], np.ndarray], text: Column | str
) -> Column:
    """A double for each text, computed slice by slice."""

    def compute_batch(texts: pa.Array) -> pa.Array:
        parts = [
            compute(texts[start:stop])
            for start, stop in _slice_ranges(texts, SLICE_BYTES)
        ]
        return pa.array(np.concatenate([np.empty(0), *parts]))

    return F.arrow_udf(compute_batch, "double")(text)


def slice_batches(batches: Batches, slice_bytes: int = SLICE_BYTES) -> Batches:
    """The same rows in batches of about ``slice_bytes`` of ``text``. No text is cut."""
    for batch in batches:
        for start, stop in _slice_ranges(batch["text"], slice_bytes):
            yield batch[start:stop]


def get_bytes_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries end to end, and the offsets between which each of them lies."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(items: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``items[bounds[i]:bounds[i + 1]]`` for every ``i``."""
    item_bytes = items.itemsize * int(np.prod(items.shape[1:]))
    data = np.ascontiguousarray(items).reshape(-1).view(np.uint8)
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * item_bytes),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def rows_as_binaries(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(matrix, np.arange(len(matrix) + 1))


def binaries_as_rows(
    values: pa.Array | pa.ChunkedArray, dtype: type, width: int
) -> np.ndarray:
    return get_bytes_and_offsets(values)[0].view(dtype).reshape(len(values), width)


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The places at which the runs of equal keys start, and after them the number of rows."""
    is_bound = np.ones(len(keys[0]) + 1, bool)
    is_bound[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_bound)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The offsets between which runs of these sizes lie when they are put end to end."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _slice_ranges(texts: pa.Array, slice_bytes: int) -> Iterator[tuple[int, int]]:
    # Every row counts for some bytes, which bounds the rows of a slice of empty texts.
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 64
    return pairwise(find_run_offsets(np.cumsum(sizes) // slice_bytes).tolist())
