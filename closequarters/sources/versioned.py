"""Versioned Parquet tables with atomic updates.

Overwriting a directory deletes the old rows before the new ones are committed, and the write cannot
read the data it replaces. Instead, each update writes a new directory and then commits a numbered
manifest listing the active directories. A failure before the commit leaves the table unchanged.
Concurrent writers are not supported.
"""

import json
from collections.abc import Collection
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from closequarters.sources.files import SharedPath
from closequarters.sources.sinks import get_column_names, create_empty_df


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._columns = get_column_names(schema)

    def latest_version(self, before: int | None = None) -> int | None:
        """Return the latest committed version, considering only versions below ``before`` if given."""
        names = SharedPath(self._spark, f"{self._path}/_versions").names()
        versions = (
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )
        return max(
            (version for version in versions if before is None or version < before),
            default=None,
        )

    def _next_version(self) -> int:
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def _listing(self, version: int) -> SharedPath:
        return SharedPath(self._spark, f"{self._path}/_versions/{version}.json")

    def _folders(self, version: int | None) -> list[str]:
        return [] if version is None else json.loads(self._listing(version).read_text())

    def _publish(self, version: int, folders: list[str]) -> None:
        self._listing(version).publish_text(json.dumps(sorted(folders), indent=1))

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*(f"{self._path}/{folder}" for folder in folders)).select(
            self._columns
        )

    @staticmethod
    def _fresh_folder() -> str:
        return f"write=w{uuid4().hex}"


class SnapshotTable(_VersionedTable):
    """A table that is fully rewritten on each update, such as per-vessel state or a top-N list.

    Streaming jobs update it every micro-batch, so each instance retains only the latest
    ``KEPT_VERSIONS`` snapshots it wrote. Snapshots written by other instances are not deleted.
    """

    KEPT_VERSIONS = 10

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path, schema)
        self._written: list[tuple[int, str]] = []

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest one preceding version ``before``."""
        return self._read(self._folders(self.latest_version(before)))

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Commit a new snapshot. This is a no-op if the version already exists."""
        version = self._next_version() if version is None else version
        if self._listing(version).exists():
            return
        folder = self._fresh_folder()
        df.select(self._columns).write.parquet(f"{self._path}/{folder}")
        self._publish(version, [folder])
        self._written.append((version, folder))
        if len(self._written) > self.KEPT_VERSIONS:
            expired_version, expired_folder = self._written.pop(0)
            self._listing(expired_version).remove()
            SharedPath(self._spark, f"{self._path}/{expired_folder}").remove()


class DayPartitionedTable(_VersionedTable):
    """A table partitioned by ``event_day``. Updates rewrite only the affected partitions."""

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the given day partitions from the latest version, or all partitions by default."""
        folders = self._folders(self.latest_version())
        return self._read(
            [
                folder
                for folder in folders
                if days is None or _parse_partition_day(folder) in days
            ]
        )

    def replace(self, df: DataFrame, days: Collection[date] | None = None) -> None:
        """Overwrite the given day partitions, or all by default. Those with no rows in ``df`` are cleared."""
        folder = self._fresh_folder()
        rebalanced_df = df.select(self._columns).hint("rebalance", "event_day")
        rebalanced_df.write.parquet(f"{self._path}/{folder}", partitionBy="event_day")
        names = SharedPath(self._spark, f"{self._path}/{folder}").names()
        folders = [
            f"{folder}/{name}" for name in names if name.startswith("event_day=")
        ]
        if days is not None:
            if unexpected_days := sorted(
                set(map(_parse_partition_day, folders)) - set(days)
            ):
                raise ValueError(
                    f"rows for days that are not being replaced: {unexpected_days}"
                )
            current_folders = self._folders(self.latest_version())
            folders += [
                path
                for path in current_folders
                if _parse_partition_day(path) not in days
            ]
        self._publish(self._next_version(), folders)


def get_distinct_days(df: DataFrame, column: str = "event_day") -> set[date]:
    """Collect the distinct dates in ``column`` to identify the affected partitions."""
    return {day for (day,) in df.select(column).distinct().collect()}


def _parse_partition_day(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])
