"""Read files by URL, one file per task.

Spark's file readers need a file system that supports listing and seeking, which a web server is
not. Here each task downloads its own file, with no listing and no data passing through the driver.
Spark cannot push column pruning or predicates into these reads, so callers pass them explicitly.
"""

from __future__ import annotations

import bz2
import gzip
import io
import itertools
import re
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from time import sleep
from typing import BinaryIO
from urllib.error import HTTPError
from urllib.parse import quote, unquote, urlsplit
from urllib.request import Request, url2pathname, urlopen

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from webgloss.sources.task_files import locate

# Pickle the task code by value, so executors don't need this package installed.
for module in (__name__, locate.__module__):
    cloudpickle.register_pickle_by_value(sys.modules[module])

# Prefix filters by string column. A row matches if each column starts with one of its prefixes.
Prefixes = Mapping[str, Sequence[str]]

HEADERS = {"User-Agent": "webgloss"}
TIMEOUT_SECONDS = 120
# Exponential backoff schedule for retryable HTTP errors.
RETRY_DELAYS_SECONDS = (2, 4, 8, 16, 32, 64)
RETRYABLE_STATUS_CODES = (429, 500, 502, 503, 504)
BATCH_ROWS = 20_000
_DECOMPRESSORS = {".gz": gzip.open, ".bz2": bz2.open}


def build_file_url(prefix: str, path: str) -> str:
    """Join a URL prefix and a percent-encoded file path with a single slash."""
    return f"{prefix.rstrip('/')}/{quote(path.lstrip('/'), safe='/=,')}"


def read_parquet_urls(
    spark: SparkSession,
    urls: Sequence[str],
    columns: Iterable[str] | None = None,
    prefixes: Prefixes | None = None,
) -> DataFrame:
    """Read Parquet files by URL, restoring ``name=value`` partitions as string columns.

    The schema is taken from the first file's footer. A missing file fails the read.

    If ``columns`` is given, only those columns are fetched. ``prefixes`` prunes files and row
    groups, but does not filter the remaining rows.
    """
    with _open_seekable(urls[0]) as file:
        file_schema = pq.read_schema(file)
    partition_cols = [
        name for name in folder_values(urls[0]) if name not in file_schema.names
    ]
    fields = [field.with_nullable(True) for field in file_schema]
    fields += [pa.field(name, pa.string()) for name in partition_cols]
    if columns is not None:
        selected_cols = {name.lower() for name in columns}
        fields = [field for field in fields if field.name.lower() in selected_cols]
    schema = from_arrow_schema(pa.schema(fields), prefer_timestamp_ntz=True)
    arrow_schema = to_arrow_schema(schema)

    def fetch_batches(
        url_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for url in _iter_partition_urls(url_batches):
            yield from iter_parquet_batches(url, arrow_schema, prefixes)

    return _parallelize_urls(spark, urls).mapInArrow(fetch_batches, schema)


def copy_text_urls(
    spark: SparkSession, urls: Sequence[str], folder: str, encoding: str
) -> None:
    """Copy each text file to one decompressed UTF-8 part file in a new shared directory.

    Spark's built-in CSV and JSON readers can then infer the schema and scan the data repeatedly
    without downloading it again.
    """

    def fetch_lines(url_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for url in _iter_partition_urls(url_batches):
            lines = _iter_text_lines(url, encoding)
            while chunk := list(itertools.islice(lines, BATCH_ROWS)):
                yield pa.record_batch({"value": pa.array(chunk, pa.string())})

    lines_df = _parallelize_urls(spark, urls).mapInArrow(fetch_lines, "value string")
    lines_df.write.option("maxRecordsPerFile", 0).text(folder, lineSep="\n")


def _parallelize_urls(spark: SparkSession, urls: Sequence[str]) -> DataFrame:
    # Use an RDD, whose size Spark treats as unknown. With a local relation it would estimate the
    # data size from the URLs alone, and broadcast the files in joins.
    return spark.sparkContext.parallelize([(url,) for url in urls], len(urls)).toDF(
        "url string"
    )


def _iter_partition_urls(url_batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return (url for batch in url_batches for url in batch["url"].to_pylist())


def folder_values(url: str) -> dict[str, str | None]:
    partitions = re.findall(r"/([^/=]+)=([^/]*)(?=/)", unquote(urlsplit(url).path))
    return {
        name: None if value == "__HIVE_DEFAULT_PARTITION__" else unquote(value)
        for name, value in partitions
    }


def _range_may_contain_prefix(
    min_value: bytes, max_value: bytes, prefixes: Sequence[str]
) -> bool:
    return any(
        min_value[: len(prefix)] <= prefix <= max_value
        for prefix in map(str.encode, prefixes)
    )


def _should_read_row_group(row_group: pq.RowGroupMetaData, prefixes: Prefixes) -> bool:
    chunks = (row_group.column(i) for i in range(row_group.num_columns))
    return all(
        _range_may_contain_prefix(
            chunk.statistics.min_raw,
            chunk.statistics.max_raw,
            prefixes[chunk.path_in_schema],
        )
        for chunk in chunks
        if chunk.path_in_schema in prefixes and chunk.physical_type == "BYTE_ARRAY"
        if chunk.statistics and chunk.statistics.has_min_max
    )


def iter_parquet_batches(
    url: str, schema: pa.Schema, prefixes: Prefixes | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield a file's batches in ``schema``. Missing columns get their partition value or null."""
    partition_values, prefixes = folder_values(url), prefixes or {}
    for name in partition_values.keys() & prefixes.keys():
        if not (partition_values[name] or "").startswith(tuple(prefixes[name])):
            return
    with _open_seekable(url) as file:
        parquet = pq.ParquetFile(file)
        file_cols = [
            name for name in schema.names if name in parquet.schema_arrow.names
        ]
        row_groups = map(parquet.metadata.row_group, range(parquet.num_row_groups))
        group_indices = [
            i
            for i, group in enumerate(row_groups)
            if _should_read_row_group(group, prefixes)
        ]
        for batch in parquet.iter_batches(
            BATCH_ROWS, group_indices, file_cols, use_threads=False
        ):
            arrays = [
                (
                    batch[field.name].cast(field.type)
                    if field.name in file_cols
                    else pa.repeat(
                        pa.scalar(partition_values.get(field.name), field.type),
                        batch.num_rows,
                    )
                )
                for field in schema
            ]
            yield pa.record_batch(arrays, schema=schema)


def _iter_text_lines(url: str, encoding: str) -> Iterator[str]:
    suffix = "." + urlsplit(url).path.rpartition(".")[2].lower()
    with _request(Request(url, headers=HEADERS)) as response:
        content = (
            _DECOMPRESSORS[suffix](response) if suffix in _DECOMPRESSORS else response
        )
        for line in io.TextIOWrapper(content, encoding, errors="replace", newline="\n"):
            yield line.removesuffix("\n")


def _open_seekable(url: str) -> BinaryIO:
    """Open a URL for random access, using range requests if supported or else an in-memory copy."""
    parts = urlsplit(url)
    if parts.scheme == "file":
        return open(url2pathname(parts.path), "rb")
    if parts.scheme not in ("http", "https", "ftp"):
        filesystem, path = locate(unquote(url))
        return filesystem.open_input_file(path)
    with _request_range(url, 0, 0) as response:
        if response.status != 206:
            return io.BytesIO(response.read())
        return _RangeReader(
            url, int(response.headers["Content-Range"].rpartition("/")[2])
        )


def _request_range(url: str, first_byte: int, last_byte: int):
    return _request(
        Request(url, headers=HEADERS | {"Range": f"bytes={first_byte}-{last_byte}"})
    )


def _request(request: Request):
    for delay in RETRY_DELAYS_SECONDS:
        try:
            return urlopen(request, timeout=TIMEOUT_SECONDS)
        except HTTPError as error:
            if error.code not in RETRYABLE_STATUS_CODES:
                raise
        sleep(delay)
    return urlopen(request, timeout=TIMEOUT_SECONDS)


class _RangeReader(io.RawIOBase):
    """A seekable remote file that fetches bytes on demand with HTTP range requests."""

    def __init__(self, url: str, size: int):
        self._url = url
        self._size = size
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origin = {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
            whence
        ]
        self._position = origin + offset
        return self._position

    def readinto(self, buffer) -> int:
        end = min(self._position + len(buffer), self._size)
        if end <= self._position:
            return 0
        with _request_range(self._url, self._position, end - 1) as response:
            data = response.read()
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)
