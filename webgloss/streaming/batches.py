"""Exactly-once storage for micro-batch output."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from webgloss.sources import storage
from webgloss.sources.shards import read_partitions


@dataclass(frozen=True)
class MicroBatchTable:
    """A Parquet table under ``path``, partitioned by micro-batch (``batch=``) and then by crawl."""

    spark: SparkSession
    path: str

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless an earlier attempt committed it, and return the stored rows."""
        batch_dir = storage.format_partition_dir("batch", str(batch_id))
        batch_path = storage.join(self.path, batch_dir)
        if not storage.exists(
            self.spark, storage.join(batch_path, storage.SUCCESS_MARKER)
        ):
            storage.quarantine_incomplete_output(self.spark, self.path, batch_dir)
            df.write.partitionBy("crawl").parquet(batch_path)
        return read_partitions(self.spark, self.path, [batch_dir], df.schema)

    def read(self, schema: StructType, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with a batch ID less than ``before``."""
        batch_dirs = storage.list_committed_dirs(self.spark, self.path)
        if before is not None:
            batch_dirs = [
                name for name in batch_dirs if int(name.removeprefix("batch=")) < before
            ]
        return read_partitions(self.spark, self.path, batch_dirs, schema)
