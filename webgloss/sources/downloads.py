"""Ingest downloaded files into the line and document tables that the builders read.

Files may be compressed (``.gz``, ``.bz2``). A location is a file, a directory or a glob pattern.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from webgloss.session import materialise
from webgloss.sources import catalog, storage
from webgloss.sources.formats import detect_format, read_source


def read_directory_lines(spark: SparkSession, location: str) -> DataFrame:
    """Build ``directory_lines`` from a web directory's ``-c.tsv`` and ``-s.tsv`` files."""
    lines = spark.read.text(
        location, pathGlobFilter="*-[cs].tsv*", recursiveFileLookup=True
    )
    file_name = F.regexp_replace(
        _decode_uri("_metadata.file_name"), r"\.(?:gz|bz2)\z", ""
    )
    return lines.select(
        F.monotonically_increasing_id().alias("line_id"),
        file_name.alias("file_name"),
        F.col("value").alias("line"),
    )


def read_list_lines(
    spark: SparkSession, locations_by_list: Mapping[str, str]
) -> DataFrame:
    """Build ``list_lines`` from one location per list name, numbering the lines within each file.

    Large files are read in splits, so no task sees a whole file. A first pass counts the lines in
    each split to compute that split's line number offset.
    """
    if not locations_by_list:
        return spark.read.schema(catalog.SCHEMAS["list_lines"]).parquet()
    scans = (
        spark.read.text(location, recursiveFileLookup=True).select(
            F.lit(list_name).alias("list_name"),
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.col("value").alias("line"),
        )
        for list_name, location in locations_by_list.items()
    )
    # These IDs are consecutive within a split and deterministic across repeated scans.
    lines = reduce(DataFrame.union, scans).withColumn(
        "line_id", F.monotonically_increasing_id()
    )

    file_key = ["list_name", "file_path"]
    split_key = ["list_name", "file_path", "file_block_start"]
    cumulative_window = Window.partitionBy(*file_key).orderBy("file_block_start")
    offsets = (
        lines.groupBy(*split_key)
        .agg(F.count("*").alias("lines"), F.max("line_id").alias("last_id"))
        .select(
            *split_key,
            (F.sum("lines").over(cumulative_window) - F.col("last_id")).alias("shift"),
        )
    )
    return lines.join(materialise(offsets, "line-numbers"), split_key).select(
        "line_id",
        "list_name",
        _decode_uri(F.substring_index("file_path", "/", -1)).alias("file_name"),
        (F.col("line_id") + F.col("shift")).cast("int").alias("line_no"),
        "line",
    )


def read_source_documents(
    spark: SparkSession, dirs_by_kind: Mapping[str, str]
) -> DataFrame:
    """Build ``source_documents`` from one directory per document kind.

    ``file_name`` is relative to that directory, which preserves a mirrored site's link targets.
    ``document_id`` increases with file modification time, so later downloads have greater IDs.
    """
    scans = (
        spark.read.text(
            storage.literal(directory), wholetext=True, recursiveFileLookup=True
        ).select(
            F.lit(kind).alias("doc_kind"),
            _relative_path(_decode_uri("_metadata.file_path"), spark, directory).alias(
                "file_name"
            ),
            F.unix_millis("_metadata.file_modification_time").alias("saved_at"),
            F.col("value").alias("body"),
        )
        for kind, directory in dirs_by_kind.items()
    )
    # The low bits break ties between files saved in the same millisecond, avoiding a global window.
    timestamp_window = Window.partitionBy("saved_at").orderBy("doc_kind", "file_name")
    documents = reduce(DataFrame.union, scans)
    document_ids = documents.select(
        "doc_kind",
        "file_name",
        (F.shiftleft("saved_at", 21) + F.row_number().over(timestamp_window)).alias(
            "document_id"
        ),
    )
    with_ids = documents.join(
        materialise(document_ids, "document-ids"), ["doc_kind", "file_name"]
    )
    return with_ids.select("document_id", "doc_kind", "file_name", "body")


def read_records(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read any input table from files that already match its schema, such as saved API responses.

    The format is detected from the suffix. JSON fields are matched by name, CSV fields by position.
    """
    if name not in catalog.SCHEMAS:
        raise ValueError(
            f"unknown table {name}; choose from {', '.join(catalog.SCHEMAS)}"
        )
    schema = StructType.fromDDL(catalog.SCHEMAS[name])
    file_format = detect_format(location)
    options = {}
    if file_format != "parquet":
        options["columns"] = {
            field.name: field.dataType.simpleString() for field in schema
        }
    if file_format in ("csv", "tsv"):
        options["multiline"] = True
    return read_source(spark, [location], options=options).to(schema)


def _decode_uri(uri: Column | str) -> Column:
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _relative_path(path: Column, spark: SparkSession, base_dir: str) -> Column:
    (root,) = storage.glob(spark, storage.literal(base_dir))
    depth = len([part for part in root.split("/") if part])
    return F.regexp_replace(path, rf"^(?:[^/]+/+){{{depth}}}", "")
