"""Exact deduplication using Grace hashing.

The shuffle partitions records by a hash of their text. If a partition is too large, its task
recursively partitions it into spill files until each bucket's distinct texts fit in an
open-addressing hash table. The table compares full texts, so a hash collision never merges
different texts.

To handle skew, heavily duplicated texts (hot keys) are first salted across all partitions and
deduplicated per salt. A second pass then deduplicates the one row kept for each salt.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from webgloss.llm.batches import (
    Batches,
    map_partitions,
    regrouped,
    to_spark_schema,
    get_text_bytes,
)
from webgloss.llm.corpus import filter_non_null_ids, select_id_and_text
from webgloss.llm.skew import hot_keys, add_salt
from webgloss.session import materialise, get_scratch_root
from webgloss.sources import storage, task_files

HASH_TABLE_BYTES = 64 * 2**20
_FAN_OUT = 32
_BYTES_PER_GROUP = 200
_DEDUP_RESULT_SCHEMA = pa.schema(
    {"keep_id": "int64", "group_size": "int64", "kept": "bool", "text_sha256": "string"}
)


def find_duplicates(
    docs: DataFrame, *, table_bytes: int = HASH_TABLE_BYTES
) -> DataFrame:
    """Annotate each document with its duplicate group and the document to keep from that group.

    Texts are duplicates if they are identical after ASCII lowercasing; null is treated as empty.
    The largest ``doc_id`` is kept. Repeated rows count as duplicates, and exactly one row per group
    is marked ``kept``. Rows with a null ``doc_id`` are dropped.

    Args:
        table_bytes: per-task memory budget for distinct texts. Beyond it, the task spills.

    Returns:
        ``doc_id``, ``keep_id``, ``group_size``, ``kept``, and the ``text_sha256`` of the
        lowercased text.
    """
    rows = filter_non_null_ids(select_id_and_text(docs))
    return _mark_duplicates(rows, table_bytes).select(
        "doc_id", *_DEDUP_RESULT_SCHEMA.names
    )


def drop_duplicates(
    docs: DataFrame, *, table_bytes: int = HASH_TABLE_BYTES
) -> DataFrame:
    """Return the rows that ``find_duplicates`` marks as kept, with all their original columns."""
    rows = filter_non_null_ids(docs)
    return (
        _mark_duplicates(rows, table_bytes)
        .filter("kept")
        .select(rows.columns)
        .toDF(*docs.columns)
    )


def _mark_duplicates(rows: DataFrame, table_bytes: int) -> DataFrame:
    spark = rows.sparkSession
    deduplicator = GraceHashDeduplicator(
        storage.qualify_path(spark, get_scratch_root(spark)), table_bytes
    )
    # Spark's lower() also folds non-ASCII letters, but duplicates still get the same key.
    partition_key = F.xxhash64(F.lower(F.coalesce("text", F.lit(""))))

    def shuffle_and_mark(df: DataFrame, *salt_cols: str) -> DataFrame:
        schema = StructType([*df.schema, *to_spark_schema(_DEDUP_RESULT_SCHEMA)])
        return map_partitions(
            df.repartition(partition_key, *salt_cols), deduplicator.judge, schema
        )

    records = rows.withColumn("copies", F.lit(1).cast("bigint"))
    hot_hashes = hot_keys(rows, partition_key)
    if not hot_hashes:
        return shuffle_and_mark(records)

    salted_results = materialise(
        shuffle_and_mark(
            add_salt(records.filter(partition_key.isin(hot_hashes)), "doc_id"), "salt"
        ),
        "shares",
    )
    representatives = salted_results.filter("kept").selectExpr(
        "doc_id", "text", "group_size AS copies"
    )
    global_results = shuffle_and_mark(representatives).select(
        F.col("doc_id").alias("leader"), *_DEDUP_RESULT_SCHEMA.names
    )
    hot_key_results = (
        salted_results.selectExpr(
            *records.columns, "text_sha256", "keep_id AS leader", "kept AS leads"
        )
        .join(global_results, ["leader", "text_sha256"])
        .withColumn("kept", F.col("kept") & F.col("leads"))
        .drop("leader", "leads")
    )
    return shuffle_and_mark(
        records.filter(~partition_key.isin(hot_hashes))
    ).unionByName(hot_key_results)


@dataclass(slots=True)
class DuplicateGroup:
    """Aggregate state for the records with identical content."""

    code: int
    content: bytes
    size: int = 0
    keep_id: int = -(2**63)
    has_kept_row: bool = False


class ContentHashTable:
    """Open-addressing hash table with linear probing that maps full contents to their groups."""

    def __init__(self, hash_of: Callable[[bytes], int] = xxh3_64_intdigest):
        self._hash_of = hash_of
        self._slots: list[DuplicateGroup | None] = [None] * 64
        self.groups = 0
        self.bytes = 0

    def group_of(self, content: bytes) -> DuplicateGroup:
        """Return the group with exactly this content, creating it if necessary."""
        hash_code = self._hash_of(content)
        slot = self._place(hash_code, content)
        group = self._slots[slot]
        if group is None:
            group = self._slots[slot] = DuplicateGroup(hash_code, content)
            self.groups += 1
            self.bytes += len(content) + _BYTES_PER_GROUP
            if 2 * self.groups > len(self._slots):
                self._grow()
        return group

    def _place(self, hash_code: int, content: bytes) -> int:
        slot = hash_code % len(self._slots)
        while (group := self._slots[slot]) and (
            group.code != hash_code or group.content != content
        ):
            slot = (slot + 1) % len(self._slots)
        return slot

    def _grow(self) -> None:
        groups = [group for group in self._slots if group]
        self._slots = [None] * (4 * len(self._slots))
        for group in groups:
            self._slots[self._place(group.code, group.content)] = group


@dataclass(frozen=True)
class GraceHashDeduplicator:
    """Marks duplicates within one partition of records.

    Each record has a ``doc_id``, a ``text`` and ``copies``, the number of rows it represents.
    Every task attempt spills to its own directories under ``scratch`` and cleans them up.
    """

    scratch: str
    table_bytes: int

    def judge(self, batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes > self.table_bytes:
                return self._judge_in_parts(chain(buffer, batches), depth=1)
        return self._judge_bucket(lambda: iter(buffer), depth=0)

    def _judge_bucket(self, read_batches: Callable[[], Batches], depth: int) -> Batches:
        table = self._table_of(read_batches())
        if table is None:
            return self._judge_in_parts(read_batches(), depth + 1)
        return (_append_dedup_columns(batch, table) for batch in read_batches())

    def _table_of(self, batches: Batches) -> ContentHashTable | None:
        """Build the bucket's hash table, or return ``None`` if it exceeds the memory budget.

        A single distinct text is always accepted, whatever its size.
        """
        table = ContentHashTable()
        for batch in batches:
            doc_ids = batch["doc_id"].to_pylist()
            counts = batch["copies"].to_pylist()
            for content, doc_id, count in zip(_get_dedup_keys(batch), doc_ids, counts):
                group = table.group_of(content)
                group.size += count
                group.keep_id = max(group.keep_id, doc_id)
            if table.bytes > self.table_bytes and table.groups > 1:
                return None
        return table

    def _judge_in_parts(self, batches: Batches, depth: int) -> Batches:
        files, scratch_root = task_files.locate(self.scratch)
        spill_dir = storage.join(scratch_root, f"webgloss-spill-{uuid.uuid4().hex}")
        files.create_dir(spill_dir)
        try:
            for path in _spill(batches, files, spill_dir, seed=depth):
                yield from self._judge_bucket(
                    partial(_read_spill_file, files, path), depth
                )
        finally:
            files.delete_dir(spill_dir)


def _get_dedup_keys(batch: pa.RecordBatch) -> list[bytes]:
    return [text.lower() for text in get_text_bytes(batch)]


def _append_dedup_columns(
    batch: pa.RecordBatch, table: ContentHashTable
) -> pa.RecordBatch:
    results = []
    for content, doc_id in zip(_get_dedup_keys(batch), batch["doc_id"].to_pylist()):
        group = table.group_of(content)
        is_kept = doc_id == group.keep_id and not group.has_kept_row
        group.has_kept_row |= is_kept
        results.append(
            (group.keep_id, group.size, is_kept, hashlib.sha256(content).hexdigest())
        )
    for field, values in zip(_DEDUP_RESULT_SCHEMA, zip(*results)):
        batch = batch.append_column(field, pa.array(values, field.type))
    return batch


def _spill(batches: Batches, files: FileSystem, folder: str, seed: int) -> list[str]:
    """Hash-partition records into spill files by content. Each recursion level has its own seed."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    writers = {}
    with ExitStack() as stack:
        for batch in batches:
            buckets = np.array(
                [
                    xxh3_64_intdigest(key, seed) % _FAN_OUT
                    for key in _get_dedup_keys(batch)
                ]
            )
            for bucket in np.unique(buckets):
                path = storage.join(folder, f"{bucket}.arrows")
                if path not in writers:
                    stream = stack.enter_context(files.open_output_stream(path))
                    writer = pa.ipc.new_stream(stream, batch.schema, options=options)
                    writers[path] = stack.enter_context(writer)
                writers[path].write_batch(batch.filter(buckets == bucket))
    return list(writers)


def _read_spill_file(files: FileSystem, path: str) -> Batches:
    with files.open_input_stream(path) as stream:
        yield from regrouped(pa.ipc.open_stream(stream))
