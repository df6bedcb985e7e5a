"""Read third-party CSV, TSV, JSON and Parquet files directly, without a conversion step."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from webgloss.functions.text import trim
from webgloss.operators.columns import quoted
from webgloss.session import new_scratch_path
from webgloss.sources import remote, storage
from webgloss.sources.shards import find_shards, read_shards
from webgloss.sources.sinks import CSV_DIALECT, PRESERVE_EMPTY_STRING_OPTIONS

FORMAT_BY_SUFFIX = {
    "csv": "csv",
    "tsv": "tsv",
    "json": "json",
    "jsonl": "jsonl",
    "ndjson": "jsonl",
    "parquet": "parquet",
}
_SUFFIX_PATTERN = re.compile(
    rf"\.({'|'.join(FORMAT_BY_SUFFIX)})(?:\.(?:gz|bz2|zst))?(?:\?|$)", re.I
)

# CSV options that a spec can set, mapped to their Spark reader option names.
CSV_OPTIONS = {
    "header": "header",
    "sep": "sep",
    "delim": "sep",
    "delimiter": "sep",
    "quotechar": "quote",
    "escapechar": "escape",
    "comment": "comment",
    "na_values": "nullValue",
    "encoding": "encoding",
    "date_format": "dateFormat",
    "timestamp_format": "timestampNTZFormat",
    "multiline": "multiLine",
}
_SUPPORTED_OPTIONS = {
    "csv": {*CSV_OPTIONS, "columns", "all_varchar", "ignore_errors"},
    "json": {"columns", "encoding", "ignore_errors"},
    "parquet": {"union_by_name"},
}
_FORMAT_FAMILIES = {
    "csv": "csv",
    "tsv": "csv",
    "json": "json",
    "jsonl": "json",
    "parquet": "parquet",
}

# Common SQL type names that Spark lacks or interprets differently. Others pass through unchanged.
SPARK_TYPES = {
    "VARCHAR": "STRING",
    "TEXT": "STRING",
    "TIMESTAMP": "TIMESTAMP_NTZ",
    "TIMESTAMPTZ": "TIMESTAMP_LTZ",
}


def detect_format(url: str) -> str:
    """Detect the file format from the suffix, ignoring case, compression and query string."""
    match = _SUFFIX_PATTERN.search(url)
    return FORMAT_BY_SUFFIX[match[1].lower()] if match else "parquet"


def is_web_url(url: str) -> bool:
    return url.lower().startswith(("http://", "https://"))


def to_spark_path(url: str) -> str:
    """Convert a path or URL to the form that Spark's file systems expect."""
    if url.startswith("file://"):
        return unquote(re.sub(r"\?[^/]*=.*", "", url))
    return re.sub(r"^s3://", "s3a://", url)


def read_source(
    spark: SparkSession,
    urls: Sequence[str],
    file_format: str | None = None,
    options: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Read files, directories, glob patterns or HTTP(S) URLs into one DataFrame.

    If ``file_format`` (``csv``, ``tsv``, ``json``, ``jsonl`` or ``parquet``) is omitted, it is
    detected from the first URL. CSV has a header by default, and CSV and JSON schemas are inferred
    unless ``options["columns"]`` maps names to types. A malformed record fails the read unless
    ``ignore_errors`` is set.
    """
    options = dict(options or {})
    file_format = (file_format or detect_format(urls[0])).lower()
    if file_format not in _FORMAT_FAMILIES:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {', '.join(_FORMAT_FAMILIES)}"
        )
    family = _FORMAT_FAMILIES[file_format]
    unknown_options = options.keys() - _SUPPORTED_OPTIONS[family]
    if unknown_options:
        raise ValueError(
            f"unknown {family} option {', '.join(sorted(unknown_options))}"
        )
    has_web_urls = any(map(is_web_url, urls))
    if has_web_urls and not all(map(is_web_url, urls)):
        raise ValueError("one table cannot mix web addresses with other paths")

    if family == "parquet":
        if has_web_urls:
            return remote.read_parquet_urls(spark, urls)
        files = [
            file for url in urls for file in find_shards(spark, to_spark_path(url))
        ]
        return read_shards(spark, files, by_name=bool(options.get("union_by_name")))

    if has_web_urls:
        paths = [_download(spark, urls, options.pop("encoding", "utf-8-sig"))]
    else:
        paths = [to_spark_path(url) for url in urls]
    reader = _build_text_reader(spark, options)
    if family == "json":
        return reader.json(
            paths,
            multiLine=file_format == "json" and _is_multiline_json(spark, paths[0]),
        )
    is_tsv = "tsv" in (file_format, detect_format(urls[0]))
    return reader.options(**_build_csv_options(options, "\t" if is_tsv else ",")).csv(
        paths
    )


def _download(spark: SparkSession, urls: Sequence[str], encoding: str) -> str:
    download_dir = new_scratch_path(spark, "download")
    remote.copy_text_urls(spark, urls, download_dir, encoding)
    storage.remove_on_exit(spark, download_dir)
    return storage.literal(download_dir)


def _build_text_reader(
    spark: SparkSession, options: Mapping[str, Any]
) -> DataFrameReader:
    mode = "DROPMALFORMED" if options.get("ignore_errors") else "FAILFAST"
    reader = spark.read.option("mode", mode)
    if "columns" not in options:
        return reader
    columns = options["columns"].items()
    fields = (
        f"{quoted(str(name))} {_to_spark_type(sql_type)}" for name, sql_type in columns
    )
    return reader.schema(", ".join(fields))


def _to_spark_type(sql_type: str) -> str:
    if sql_type.endswith("[]"):
        return f"ARRAY<{_to_spark_type(sql_type[:-2])}>"
    return SPARK_TYPES.get(sql_type.upper(), sql_type)


def _build_csv_options(options: Mapping[str, Any], sep: str) -> dict[str, Any]:
    defaults = {
        "header": True,
        "sep": sep,
        "inferSchema": not options.get("all_varchar"),
    }
    overrides = {
        CSV_OPTIONS[name]: value
        for name, value in options.items()
        if name in CSV_OPTIONS
    }
    # For schema inference "" must stay null, or one quoted blank makes a numeric column a string.
    empty_string_options = PRESERVE_EMPTY_STRING_OPTIONS if "columns" in options else {}
    return CSV_DIALECT | empty_string_options | defaults | overrides


def _is_multiline_json(spark: SparkSession, path: str) -> bool:
    """Return whether a ``.json`` file is a single JSON document rather than JSON Lines."""
    line = trim("value")
    lines = spark.read.text(path).filter(line != "")
    first_row = lines.select(line.startswith("{") & line.endswith("}")).first()
    return first_row is not None and not first_row[0]
