"""Write WARC archives and read them through an index.

Writing produces an index with the file, offset, length, URL and digest of every record. A reader
first selects index rows with any filter or join. The selected records are then sorted by file and
offset, nearby records are coalesced into one byte range, and only those ranges are fetched.

An archive folder holds the ``.warc.gz`` files in ``archives`` and the index in ``index.parquet``.
Each task attempt writes its own files, and only the attempts that Spark commits are indexed.
Orphaned files from a lost executor are therefore never read.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.llm.batches import (
    Batches,
    rows_to_batches,
    map_partitions,
    iter_rows,
    to_spark_schema,
)
from webgloss.llm.corpus import utf8_bytes
from webgloss.llm.skew import replicate_per_salt, add_salt, collect_salts
from webgloss.llm.warc_records import (
    Record,
    build_warcinfo_member,
    build_page_member,
    parse_member,
)
from webgloss.operators.annotate import annotate
from webgloss.session import BROADCAST_BYTES, materialise, get_threshold
from webgloss.sources import storage, task_files

MIN_REVISIT_BYTES = 100
FILE_BYTES = 2**30
MAX_GAP_BYTES = 64 * 2**10
MAX_RANGE_BYTES = 8 * 2**20

_BYTES_PER_READ_TASK = 128 * 2**20
_BYTES_PER_ORIGINAL = 128
_METADATA_FIELDS = {
    "page_id": "int64",
    "url": "string",
    "record_type": "string",
    "refers_to": "int64",
    "payload_bytes": "int64",
    "payload_digest": "string",
}
_LOCATION_FIELDS = {"file": "string", "offset": "int64", "length": "int64"}
_INDEX_SCHEMA = pa.schema(_METADATA_FIELDS | _LOCATION_FIELDS)
_RECORDS_SCHEMA = pa.schema(_METADATA_FIELDS | {"payload": "binary"})


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``, and return the index.

    The payload is the UTF-8 encoded HTML; null is treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id is a ``response``, and
    each other page is a ``revisit`` that ``refers_to`` it. Duplicate rows each get a record, a page
    with a null id is always a response, and a page without a URL gets a placeholder target URI.

    Args:
        folder: a new folder that all executors can access.
        captured_at: the timestamp of the records; defaults to the current time.
        file_bytes: roll over to a new file once the current one reaches this size.
    """
    spark = pages.sparkSession
    archives_path = _archives_path(spark, folder)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Batches) -> Batches:
        return rows_to_batches(
            _write_files(iter_rows(batches), archives_path, date, file_bytes),
            _INDEX_SCHEMA,
        )

    index = map_partitions(
        _with_originals(pages, min_revisit_bytes), write_partition, _INDEX_SCHEMA
    )
    index.write.parquet(storage.join(folder, "index.parquet"))
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    path = storage.literal(storage.join(folder, "index.parquet"))
    return spark.read.schema(to_spark_schema(_INDEX_SCHEMA)).parquet(path)


def read_records(
    index_rows: DataFrame, folder: str, *, max_gap: int = MAX_GAP_BYTES
) -> DataFrame:
    """Read the records for the given index rows, with every column as stored in the archive.

    The ``payload`` of a revisit is null; use ``read_pages`` to resolve it.

    Args:
        max_gap: maximum number of unneeded bytes to fetch between two records to save a request.
    """
    archives_path = _archives_path(index_rows.sparkSession, folder)

    def read_partition(batches: Batches) -> Batches:
        return rows_to_batches(
            (
                record
                for _, record in _fetch_records(
                    iter_rows(batches), archives_path, max_gap
                )
            ),
            _RECORDS_SCHEMA,
        )

    return map_partitions(
        _partition_by_location(index_rows.select(*_LOCATION_FIELDS)),
        read_partition,
        _RECORDS_SCHEMA,
    )


def read_pages(
    index_rows: DataFrame, folder: str, *, max_gap: int = MAX_GAP_BYTES
) -> DataFrame:
    """Return the index rows with their ``payload``, resolving revisits to the original response."""
    spark = index_rows.sparkSession
    archives_path = _archives_path(spark, folder)
    is_response = F.col("record_type") == "response"
    responses = (
        read_index(spark, folder)
        .filter(is_response)
        .groupBy("page_id", "payload_digest")
    )
    originals = responses.agg(F.min(F.struct(*_LOCATION_FIELDS)).alias("place"))
    resolved_revisits = annotate(
        index_rows.filter(~is_response).select(*_METADATA_FIELDS),
        originals,
        on=["refers_to", "payload_digest"],
        annotation_on=["page_id", "payload_digest"],
        required=True,
    ).select(*_METADATA_FIELDS, "place.*")
    rows_to_fetch = (
        index_rows.filter(is_response)
        .select(_INDEX_SCHEMA.names)
        .unionByName(resolved_revisits)
    )

    def read_partition(batches: Batches) -> Batches:
        get_metadata = itemgetter(*_METADATA_FIELDS)
        fetched = _fetch_records(iter_rows(batches), archives_path, max_gap)
        return rows_to_batches(
            ((*get_metadata(row), record.payload) for row, record in fetched),
            _RECORDS_SCHEMA,
        )

    return map_partitions(
        _partition_by_location(materialise(rows_to_fetch, "wanted-records")),
        read_partition,
        _RECORDS_SCHEMA,
    )


def coalesce_byte_ranges(
    rows: Iterable[dict], max_gap: int, max_range: int = MAX_RANGE_BYTES
) -> Iterator[list[dict]]:
    """Group one file's index rows, sorted by offset, into one list per range request."""
    group: list[dict] = []
    size = end = 0
    for row in rows:
        gap = max(row["offset"] - end, 0) if group else 0
        if group and (gap > max_gap or size + gap + row["length"] > max_range):
            yield group
            group, size, gap = [], 0, 0
        group.append(row)
        size += gap + row["length"]
        end = row["offset"] + row["length"]
    if group:
        yield group


def _archives_path(spark: SparkSession, folder: str) -> str:
    return storage.qualify_path(spark, storage.join(folder, "archives"))


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the pages with their payloads and, for duplicate payloads, the ``original`` page."""
    payloads = pages.select(
        F.col("page_id").cast("bigint"), "url", utf8_bytes("html").alias("payload")
    )
    payloads = add_salt(
        payloads.withColumn("digest", F.sha2("payload", 256)), "page_id"
    )
    is_dedup_candidate = F.col("page_id").isNotNull() & (
        F.length("payload") >= min_revisit_bytes
    )
    original = F.min(F.struct("page_id", "url")).alias("original")
    by_digest = payloads.filter(is_dedup_candidate).groupBy("digest")
    duplicates = by_digest.agg(
        original, F.count("*").alias("pages"), collect_salts()
    ).filter("pages > 1")
    originals = materialise(
        replicate_per_salt(duplicates.drop("pages")), "original-pages"
    )

    estimated_bytes = F.sum(
        F.zeroifnull(F.octet_length("original.url")) + _BYTES_PER_ORIGINAL
    )
    can_broadcast = (originals.agg(estimated_bytes).first()[0] or 0) <= get_threshold(
        pages.sparkSession, BROADCAST_BYTES
    )
    originals = originals.hint("broadcast" if can_broadcast else "merge")
    return payloads.join(originals, ["digest", "salt"], "left").drop("salt")


def _write_files(
    pages: Iterator[dict], folder: str, date: str, file_bytes: int
) -> Iterator[tuple]:
    """Write the pages to WARC files, rolling over at ``file_bytes``, and yield their index rows."""
    filesystem, folder = task_files.locate(folder)
    for first_page in pages:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(
            storage.join(folder, file_name), None, 2**20
        ) as stream:
            offset = stream.write(build_warcinfo_member(file_name, date))
            for page in chain([first_page], pages):
                record, original_url = _build_record(page)
                length = stream.write(build_page_member(record, date, original_url))
                yield *record[:-1], file_name, offset, length
                offset += length
                if offset >= file_bytes:
                    break


def _build_record(page: dict) -> tuple[Record, str | None]:
    page_id = page["page_id"]
    payload = page["payload"]
    original = page["original"]
    record = Record(
        page_id, page["url"], "response", None, len(payload), page["digest"], payload
    )
    if original is None or page_id in (None, original["page_id"]):
        return record, None
    revisit = record._replace(
        record_type="revisit", refers_to=original["page_id"], payload=None
    )
    return revisit, original["url"]


def _partition_by_location(index_rows: DataFrame) -> DataFrame:
    """Range-partition and sort index rows by location, scaling the partition count to their bytes."""
    total_bytes = index_rows.agg(F.sum("length")).first()[0] or 0
    parallelism = index_rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(total_bytes / _BYTES_PER_READ_TASK), parallelism)
    # Including page_id avoids skew by spreading the many revisits of one response across tasks.
    sort_columns = [
        name for name in ("file", "offset", "page_id") if name in index_rows.columns
    ]
    return index_rows.repartitionByRange(
        num_partitions, *sort_columns
    ).sortWithinPartitions(*sort_columns)


def _fetch_records(
    rows: Iterator[dict], folder: str, max_gap: int
) -> Iterator[tuple[dict, Record]]:
    filesystem, folder = task_files.locate(folder)
    for file_name, file_rows in groupby(rows, itemgetter("file")):
        with filesystem.open_input_file(storage.join(folder, file_name)) as file:
            for group in coalesce_byte_ranges(file_rows, max_gap):
                start, end = (
                    group[0]["offset"],
                    group[-1]["offset"] + group[-1]["length"],
                )
                content = file.read_at(end - start, start)
                for row in group:
                    relative_offset = row["offset"] - start
                    yield row, parse_member(
                        content[relative_offset : relative_offset + row["length"]]
                    )
