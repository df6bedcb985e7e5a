"""Read and filter manifests, which list a table's files as one relative path per line.

An index has too many files to list or scan in full, so its manifest is filtered by path before
any data file is opened.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webgloss.functions.text import contains_any, first_match, trim_end
from webgloss.operators.columns import to_name_list, collect_bounded
from webgloss.session import MAX_FILES
from webgloss.sources import storage
from webgloss.workspace import Workspace, job


def parse_manifest_lines(lines: DataFrame, line_column: str = "line") -> DataFrame:
    """Parse lines into ``file_path`` rows, trimming trailing whitespace and dropping blanks."""
    return lines.select(trim_end(line_column).alias("file_path")).filter(
        F.col("file_path") != ""
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the paths from a plain or compressed manifest file."""
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"the manifest {path} does not exist")
    return parse_manifest_lines(spark.read.text(storage.literal(path)), "value")


def create_manifest(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(pa.table({"file_path": pa.array(paths, pa.string())}))


def filter_manifest(
    manifest: DataFrame, grep: str | Sequence[str] = (), count: int | None = None
) -> DataFrame:
    """Keep paths containing any ``grep`` substring, then take the first ``count`` in path order."""
    if grep:
        manifest = manifest.filter(contains_any(F.col("file_path"), to_name_list(grep)))
    return manifest if count is None else manifest.orderBy("file_path").limit(count)


def select_files(
    manifest: DataFrame, grep: str | Sequence[str] = (), count: int | None = None
) -> list[str]:
    """Return the sorted, distinct paths selected by ``filter_manifest``. Raise if none remain."""
    rows = collect_bounded(filter_manifest(manifest, grep, count), MAX_FILES, "files")
    if not rows:
        raise FileNotFoundError(
            f"no file is left with grep={to_name_list(grep)} and count={count}"
        )
    return sorted({row.file_path for row in rows})


def extract_partition_value(path: Column | str, name: str) -> Column:
    """Extract the value of the path's first ``name=value`` partition directory, or null."""
    return first_match(path, rf"(?:^|/){name}=([^/]*)/")


@job
def prune_manifest(
    spark: SparkSession,
    data_dir: str,
    grep: Sequence[str] = ("CRAWL-2024", "CRAWL-2025"),
    count: int = 100,
) -> DataFrame:
    """Show which index files a scan with these filters would read, without opening any."""
    lines = Workspace(spark, data_dir).table("list_lines")
    selected_files = filter_manifest(
        parse_manifest_lines(lines.filter(F.col("list_name") == "index_manifest")),
        grep,
        count,
    )
    return selected_files.select(
        F.row_number().over(Window.orderBy("file_path")).alias("file_no"),
        "file_path",
        extract_partition_value("file_path", "crawl").alias("crawl"),
        extract_partition_value("file_path", "subset").alias("subset"),
    )
