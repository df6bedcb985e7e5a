"""An annotation table that supports upserts, stored as plain Parquet directories."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from webgloss.sources import storage

_SNAPSHOT, _CHANGES = "snapshot", "changes"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, stored as versioned directories under ``path``.

    Each directory holds a full snapshot or the changes from one upsert, and becomes visible only
    once Spark has committed it. Nothing is overwritten, so an interrupted write leaves the previous
    version readable. Directories before the latest snapshot are never read again and can be expired.

    Attributes:
        combine: reduces rows to one per key, preserving the columns. The result must not depend on
            how rows are batched into upserts; sums, maxima and latest-record-wins all qualify.
        snapshot_every: the number of upserts between full rewrites. In between, an upsert writes
            only its own rows, and ``read`` merges the changes with the snapshot.
    """

    spark: SparkSession
    path: str
    combine: Callable[[DataFrame], DataFrame]
    snapshot_every: int = 10

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert new keys and update existing ones.

        A ``version`` at or below the latest committed one is ignored, so replays are idempotent.
        """
        active_paths = list_active_version_paths(self.spark, self.path)
        latest_version = _parse_version(active_paths[-1]) if active_paths else -1
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        if not active_paths:
            self._write(df, version, _SNAPSHOT)
        elif len(active_paths) < self.snapshot_every:
            self._write(df, version, _CHANGES)
        else:
            self._write(
                df.unionByName(self._scan(active_paths, df.schema)), version, _SNAPSHOT
            )

    def compact(self, schema: StructType | str) -> None:
        """Merge any pending changes into a snapshot that any Parquet reader can use directly."""
        active_paths = list_active_version_paths(self.spark, self.path)
        if len(active_paths) > 1:
            self._write(
                self._scan(active_paths, schema),
                _parse_version(active_paths[-1]),
                _SNAPSHOT,
            )

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the table as of the last committed upsert. The result is empty if there is none."""
        active_paths = list_active_version_paths(self.spark, self.path)
        df = self._scan(active_paths, schema)
        return self.combine(df) if len(active_paths) > 1 else df

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        dir_name = f"{version:012d}-{kind}-{uuid.uuid4().hex}"
        self.combine(df).write.parquet(storage.join(self.path, dir_name))

    def _scan(self, version_paths: list[str], schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *map(storage.literal, version_paths)
        )


def list_active_version_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the paths of an upsert table's latest snapshot and all subsequent changes."""
    dir_names = storage.list_committed_dirs(spark, path)
    snapshot_indices = [
        i for i, name in enumerate(dir_names) if f"-{_SNAPSHOT}-" in name
    ]
    return (
        [storage.join(path, name) for name in dir_names[snapshot_indices[-1] :]]
        if snapshot_indices
        else []
    )


def _parse_version(version_path: str) -> int:
    return int(version_path.rpartition("/")[2].partition("-")[0])
