"""Working folders and staged results under the cluster's ``spark.checkpoint.dir``.

A result that several steps read is *staged*: written once as Parquet to shared storage. Unlike a
cache, it outlives lost executors, cuts the lineage, lets each reader scan only its own columns and
tells the planner its true size.
"""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closequarters.sources.files import SharedPath

_staging_scope: ContextVar[ExitStack | None] = ContextVar("staging_scope", default=None)


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path in shared storage."""
    return f"{_get_shared_root(spark).rstrip('/')}/closequarters/{label}-{uuid4().hex}"


def stage(frame: DataFrame) -> DataFrame:
    """Eagerly materialize a DataFrame in shared storage until the application or enclosing ``staging_scope`` ends."""
    folder = new_temp_path(frame.sparkSession, "stage")
    path = SharedPath(frame.sparkSession, folder)
    scope = _staging_scope.get()
    staged_df = _store(frame, folder, frame.sparkSession)
    if scope is None:
        path.remove_at_exit()
    else:
        scope.callback(path.remove)
    return staged_df


@contextmanager
def staging_scope() -> Iterator[None]:
    """On exit, delete the data this thread staged in the ``with`` block, so long-running jobs do not leak files."""
    with ExitStack() as scope:
        scope.callback(_staging_scope.reset, _staging_scope.set(scope))
        yield


def stage_with_ids(frame: DataFrame, name: str) -> DataFrame:
    """Stage already deduplicated rows with a unique 64-bit ID column.

    IDs are generated per partition by the write task and are stable once written.
    """
    return stage(frame.withColumn(name, F.monotonically_increasing_id()))


@contextmanager
def staged(frame: DataFrame, reader: SparkSession | None = None) -> Iterator[DataFrame]:
    """Stage a DataFrame for the duration of a ``with`` block.

    A micro-batch's session has adaptive query execution disabled; pass ``reader`` to read it back in another session.
    """
    folder = new_temp_path(frame.sparkSession, "stage")
    try:
        yield _store(frame, folder, reader or frame.sparkSession)
    finally:
        SharedPath(frame.sparkSession, folder).remove()


def _store(frame: DataFrame, folder: str, reader: SparkSession) -> DataFrame:
    frame.write.parquet(folder)
    return reader.read.schema(frame.schema).parquet(folder)


def _get_shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="closequarters-")
