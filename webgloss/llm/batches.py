"""Run Python functions over Arrow batches of bounded byte size, regardless of text length."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from webgloss.session import ship_package

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 2 * 2**20

# Tune malloc so workers reuse memory across batches instead of releasing it to the OS and paging
# it in again. Disable tokenizer threads because Spark already runs a task on every core.
_WORKER_ENVIRONMENT = {
    "MALLOC_MMAP_THRESHOLD_": str(32 * 2**20),
    "MALLOC_TRIM_THRESHOLD_": str(128 * 2**20),
    "TOKENIZERS_PARALLELISM": "false",
}


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and set defaults for their environment variables."""
    ship_package(spark)
    for name, value in _WORKER_ENVIRONMENT.items():
        spark.sparkContext.environment.setdefault(name, value)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema | StructType
) -> DataFrame:
    """Run ``mapInArrow`` over batches of at most ``BATCH_BYTES``, or of a single oversized row."""
    prepare_workers(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        return func(
            chunk for batch in batches for chunk in _split_oversized_batch(batch)
        )

    return df.mapInArrow(process_partition, to_spark_schema(schema))


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: pa.Schema | StructType,
) -> DataFrame:
    """Like ``map_partitions``, but apply ``func`` to one batch at a time."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def to_spark_schema(schema: pa.Schema | StructType) -> StructType:
    return from_arrow_schema(schema) if isinstance(schema, pa.Schema) else schema


def _split_oversized_batch(batch: pa.RecordBatch) -> Batches:
    if len(batch) > 1 and batch.nbytes > BATCH_BYTES:
        yield from _split_oversized_batch(batch[: len(batch) // 2])
        yield from _split_oversized_batch(batch[len(batch) // 2 :])
    elif len(batch):
        yield batch


def regrouped(
    batches: Batches, target_bytes: int = BATCH_BYTES, key: str | None = None
) -> Batches:
    """Coalesce small batches to about ``target_bytes``, never splitting a run of equal ``key``."""
    buffer: list[pa.RecordBatch] = []
    buffered_bytes = 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes < target_bytes:
            continue
        combined = pa.concat_batches(buffer)
        end = (
            len(combined)
            if key is None
            else _find_last_group_start(combined[key].to_numpy())
        )
        if end:
            yield combined[:end]
        buffer = [combined[end:]]
        buffered_bytes = buffer[0].nbytes
    if any(map(len, buffer)):
        yield pa.concat_batches(buffer)


def _find_last_group_start(keys: np.ndarray) -> int:
    other_key_indices = np.flatnonzero(keys != keys[-1])
    return int(other_key_indices[-1]) + 1 if len(other_key_indices) else 0


def get_text_bytes(batch: pa.RecordBatch | pa.Table) -> list[bytes]:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in batch["text"].cast(pa.binary()).to_pylist()]


def iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def rows_to_batches(rows: Iterable[Sequence], schema: pa.Schema) -> Batches:
    """Buffer rows into batches of about ``BATCH_BYTES``."""
    buffer: list[Sequence] = []
    buffered_bytes = 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(
            len(value) if isinstance(value, bytes | str) else 8 for value in row
        )
        if buffered_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - offsets, lengths)
