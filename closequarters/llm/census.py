"""Corpus-wide lookups for key sets too large to process efficiently as one row per key.

Rows are hash-partitioned into *blocks* and the 64-bit key space is range-partitioned into *shards*, with
enough of both to keep each small. A block pre-aggregates its rows to one record per distinct key, so a hot
key costs one record per block. It sends each shard its records as one packed array, and the shard responds
with an array of one value per record. Block assignment depends only on row values, so a retried task
builds the same records.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closequarters.llm.batches import (
    Columns,
    to_binary_array,
    get_bytes_and_offsets,
    find_run_offsets,
)
from closequarters.settings import get_shuffle_partitions

MESSAGE_SCHEMA = "block bigint, shard bigint, packed binary"


class Blocks:
    """A DataFrame hash-partitioned into blocks. Rows are shuffled once per query, however often it reads them."""

    def __init__(self, df: DataFrame, size: int, size_per_block: int) -> None:
        spark = df.sparkSession
        self._count = max(
            ceil(size / size_per_block), spark.sparkContext.defaultParallelism
        )
        with_block = df.withColumn(
            "block", F.pmod(F.xxhash64(*df.columns), F.lit(self._count))
        )
        self._rows = with_block.repartition(get_shuffle_partitions(spark), "block")

    def ask(
        self,
        build_request: Callable[..., tuple[np.ndarray, np.ndarray]],
        record_dtype: np.dtype,
        build_response: Callable[[np.ndarray], np.ndarray],
        prior_responses: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Send each block's records to their shards and return the responses.

        ``build_request`` takes a block's rows and the bytes of its ``prior_responses``, and returns keys in
        ascending order with one record each. ``build_response`` maps all records of a shard to one value per record.
        """
        num_shards = self._count

        def send(rows: pa.Table, *responses: np.ndarray) -> Columns:
            keys, records = build_request(rows, *responses)
            shard_ids = ((keys >> 32) * np.uint64(num_shards) >> 32).astype(np.int64)
            offsets = find_run_offsets(shard_ids)
            return (
                np.full(len(offsets) - 1, rows["block"][0].as_py()),
                shard_ids[offsets[:-1]],
                to_binary_array(records, offsets),
            )

        def respond(messages: pa.Table) -> pa.Table:
            data, offsets = get_bytes_and_offsets(messages["packed"])
            packed = to_binary_array(
                build_response(data.view(record_dtype)),
                offsets // record_dtype.itemsize,
            )
            return messages.drop_columns("packed").append_column(
                "packed", packed.cast(pa.binary())
            )

        return (
            self.apply(send, MESSAGE_SCHEMA, prior_responses)
            .groupBy("shard")
            .applyInArrow(respond, MESSAGE_SCHEMA)
        )

    def apply(
        self, func: Callable[..., Columns], schema: str, responses: Sequence[DataFrame]
    ) -> DataFrame:
        """Apply ``func`` to each block's rows and the bytes of its responses, which follow the order of its records."""
        spark_schema = StructType.fromDDL(schema)
        arrow_schema = to_arrow_schema(spark_schema)
        request_ids = range(len(responses))

        def process_group(rows: pa.Table) -> pa.Table:
            return pa.table(list(func(rows)), schema=arrow_schema)

        def process_cogroup(rows: pa.Table, messages: pa.Table) -> pa.Table:
            messages = messages.sort_by("shard")
            payloads = (
                messages["packed"].filter(pc.equal(messages["question"], i))
                for i in request_ids
            )
            return pa.table(
                list(
                    func(
                        rows,
                        *(get_bytes_and_offsets(payload)[0] for payload in payloads)
                    )
                ),
                schema=arrow_schema,
            )

        blocks = self._rows.groupBy("block")
        if not responses:
            return blocks.applyInArrow(process_group, spark_schema)
        messages = reduce(
            DataFrame.union,
            (responses[i].withColumn("question", F.lit(i)) for i in request_ids),
        )
        return blocks.cogroup(messages.groupBy("block")).applyInArrow(
            process_cogroup, spark_schema
        )
