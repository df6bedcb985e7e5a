"""File system access through Hadoop, so any path that Spark can read is supported.

PySpark has no public API for file operations or for inspecting a DataFrame's query plan. This is
the only module that accesses the JVM directly.
"""

from __future__ import annotations

import gzip
import logging
import math
import re
import uuid
from collections.abc import Sequence
from contextlib import closing
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"
QUARANTINE_DIR = "_incomplete"

_GLOB_CHARACTERS = re.compile(r"[*?\[\]{}\\]")
# The characters that Spark percent-encodes in partition directory names.
_UNSAFE_PARTITION_CHARACTERS = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_HIDDEN_FILE_PREFIX = re.compile(r"^[._]")
_SIMPLE_SCAN_NODES = ("Filter", "Project", "SubqueryAlias", "Union")
_PASS_THROUGH_NODES = ("Filter", "Project", "SubqueryAlias", "Join", "Deduplicate")
_MAX_FOOTERS = 64
_BYTES_PER_VALUE = 16


def join(base_path: str, *parts: str) -> str:
    """Join path parts with exactly one slash after ``base_path``."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def literal(path: str) -> str:
    """Escape glob characters, which Spark's readers would otherwise expand."""
    return _GLOB_CHARACTERS.sub(r"\\\g<0>", str(path))


def _percent_encode(pattern: re.Pattern, text: str) -> str:
    return pattern.sub(lambda match: f"%{ord(match[0]):02X}", text)


def format_partition_dir(column: str, value: str) -> str:
    """Return the ``column=value`` partition directory name, with the value escaped."""
    return f"{column}={_percent_encode(_UNSAFE_PARTITION_CHARACTERS, value)}"


def sanitise_file_name(text: str) -> str:
    """Escape text as a file name, preventing path traversal and names that readers treat as hidden."""
    return _percent_encode(
        _HIDDEN_FILE_PREFIX, _percent_encode(_UNSAFE_PARTITION_CHARACTERS, text)
    )


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its file system scheme, so it resolves the same on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_committed_dirs(spark: SparkSession, parent: str) -> list[str]:
    """Return the names of the subdirectories of ``parent`` that contain a committed Spark write."""
    markers = glob(spark, join(literal(parent), "*", SUCCESS_MARKER))
    return [marker.split("/")[-2] for marker in markers]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file such as a spec or a report."""
    return read_bytes(spark, path).decode("utf-8")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file, gzipped if the path ends in ``.gz``. Fails if the file exists."""
    content = text.encode("utf-8")
    write_bytes(
        spark, path, gzip.compress(content) if path.endswith(".gz") else content
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file. Fails if the file exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system. Fails if the target exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def quarantine_incomplete_output(spark: SparkSession, parent: str, name: str) -> None:
    """Move any output that an interrupted run left at ``parent/name``, so the write can be retried.

    The partial output is kept for inspection under ``parent/_incomplete``, which readers ignore.
    """
    output_path = join(parent, name)
    quarantine_path = join(parent, QUARANTINE_DIR, uuid.uuid4().hex, name)
    if exists(spark, output_path):
        log.warning("%s is unfinished; keeping it as %s", output_path, quarantine_path)
        move(spark, output_path, quarantine_path)


def remove_on_exit(spark: SparkSession, temp_dir: str) -> None:
    """Delete a directory when the application exits. Use only for directories it has just created."""
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)


def _get_analyzed_plan(df: DataFrame):
    return df._jdf.queryExecution().analyzed()


def _members(scala_seq) -> list:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the on-disk size of all inputs of ``df``. Unknown sizes count as very large."""
    leaves = _members(_get_analyzed_plan(df).collectLeaves())
    return sum(int(str(leaf.stats().sizeInBytes())) for leaf in leaves)


class SizeEstimate(NamedTuple):
    """A row count and decoded size in bytes. Unknown values are infinite."""

    rows: float
    bytes: float = math.inf


def estimate_size(df: DataFrame) -> SizeEstimate:
    """Estimate the size of all inputs of ``df``, reading a limited number of Parquet footers."""

    def estimate_leaf(leaf) -> SizeEstimate:
        node_name = leaf.nodeName()
        if node_name == "LocalRelation":
            return SizeEstimate(leaf.data().size())
        if node_name == "Range":
            return SizeEstimate(int(str(leaf.numElements())))
        if (
            node_name != "LogicalRelation"
            or (relation := leaf.relation()).toString() != "parquet"
        ):
            return SizeEstimate(math.inf)
        if len(files := relation.inputFiles()) > _MAX_FOOTERS:
            return SizeEstimate(math.inf)
        return _read_footers(df.sparkSession, tuple(files), relation.sizeInBytes())

    return SizeEstimate(
        *map(
            sum,
            zip(*map(estimate_leaf, _members(_get_analyzed_plan(df).collectLeaves()))),
        )
    )


@lru_cache(maxsize=1024)
def _read_footers(
    spark: SparkSession, uris: tuple[str, ...], stored_bytes: int
) -> SizeEstimate:
    """Sum the sizes in the footers. ``stored_bytes`` only invalidates the cache after a rewrite."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    path_class = jvm.org.apache.hadoop.fs.Path
    parquet = jvm.org.apache.parquet.hadoop
    reader_class = parquet.ParquetFileReader
    input_class = parquet.util.HadoopInputFile
    row_count = decoded_bytes = 0
    for uri in map(jvm.java.net.URI, uris):
        with closing(
            reader_class.open(input_class.fromPath(path_class(uri), conf))
        ) as reader:
            for row_group in reader.getRowGroups().toArray():
                row_count += row_group.getRowCount()
                decoded_bytes += sum(
                    map(_estimate_decoded_bytes, row_group.getColumns().toArray())
                )
    return SizeEstimate(row_count, decoded_bytes)


def _estimate_decoded_bytes(chunk) -> float:
    """Estimate a column chunk's decoded size.

    Its "uncompressed" size is not an upper bound, as dictionary encoding stores repeated strings once.
    """
    fixed_bytes = _BYTES_PER_VALUE * chunk.getValueCount()
    primitive_type = chunk.getPrimitiveType()
    if primitive_type.getPrimitiveTypeName().name() != "BINARY":
        return fixed_bytes + primitive_type.getTypeLength() * chunk.getValueCount()
    size_stats = chunk.getSizeStatistics()
    variable_bytes = size_stats and size_stats.getUnencodedByteArrayDataBytes().orElse(
        None
    )
    return fixed_bytes + (variable_bytes or math.inf)


def is_simple_scan(df: DataFrame) -> bool:
    """Return whether ``df`` only filters, projects or unions its inputs, and is cheap to rescan."""
    return _is_simple_scan_plan(_get_analyzed_plan(df))


def _is_simple_scan_plan(plan) -> bool:
    children = _members(plan.children())
    if not children:
        # An RDD's lineage is opaque to the plan and may be arbitrarily expensive.
        return plan.nodeName() != "LogicalRDD"
    return plan.nodeName() in _SIMPLE_SCAN_NODES and all(
        map(_is_simple_scan_plan, children)
    )


def find_source_scan(df: DataFrame, columns: Sequence[Column]) -> DataFrame | None:
    """Trace ``columns`` back through joins and filters to a simple scan, or return None."""
    plan, references = (
        _get_analyzed_plan(df),
        _get_analyzed_plan(df.select(*columns)).references(),
    )
    while not _is_simple_scan_plan(plan):
        sources = [
            child
            for child in _members(plan.children())
            if references.subsetOf(child.outputSet())
        ]
        if plan.nodeName() not in _PASS_THROUGH_NODES or not sources:
            return None
        plan = sources[0]
    spark = df.sparkSession
    dataset_class = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, plan), spark)


def is_deterministic(df: DataFrame) -> bool:
    return _get_analyzed_plan(df).deterministic()


def get_auto_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table that Spark broadcasts automatically."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
