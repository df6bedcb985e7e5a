"""Read multiple Parquet files as a single DataFrame."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from webgloss.sources import storage

_PARTITIONED_PATH_PATTERN = re.compile(
    r"(?P<base>.*?)(?P<folders>(?:/[^/=]+=[^/]*)*)/[^/]*", re.DOTALL
)


def find_shards(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted Parquet file paths for a file, directory tree or glob pattern.

    Spark lists the directories, in parallel if there are many. Files that don't end in ``.parquet``
    are ignored, so specs and notes can be stored alongside the data.
    """
    if storage.is_file(spark, location):
        return storage.glob(spark, storage.literal(location))
    pattern = storage.literal(location) if storage.exists(spark, location) else location
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    try:
        files = reader.load(pattern).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"{location} does not exist") from error
    if not files:
        raise FileNotFoundError(f"{location} holds no Parquet file")
    return sorted(unquote(file) for file in files)


def read_shards(
    spark: SparkSession, files: Iterable[str], *, by_name: bool = False
) -> DataFrame:
    """Read each of the given files once, restoring ``name=value`` partitions as string columns.

    By default the files are assumed to share one schema. With ``by_name`` their schemas are merged:
    columns are matched by name, missing ones are null and narrower types are widened, at the cost
    of a pass over the file footers.
    """
    paths_by_layout = defaultdict(list)
    for file in dict.fromkeys(files):
        paths_by_layout[_parse_partition_layout(file)].append(storage.literal(file))
    if not paths_by_layout:
        raise FileNotFoundError("there is no file to read")

    dfs = []
    for (base_path, partition_cols), paths in paths_by_layout.items():
        options = {"basePath": base_path} if base_path else {}
        if by_name:
            paths_by_schema = _group_by_schema(spark, paths)
        else:
            paths_by_schema = {spark.read.parquet(paths[0]).schema: paths}
        for file_schema, group_paths in paths_by_schema.items():
            # Avoid partition type inference, which would read crawl=007 as the number 7.
            file_cols = {name.lower() for name in file_schema.names}
            partition_fields = [
                StructField(c, StringType())
                for c in partition_cols
                if c.lower() not in file_cols
            ]
            schema = StructType([*file_schema, *partition_fields])
            dfs.append(
                spark.read.options(**options).schema(schema).parquet(*group_paths)
            )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def read_with_merged_schema(spark: SparkSession, location: str) -> DataFrame:
    """Read all shards at a location as one DataFrame, allowing for schema evolution."""
    return read_shards(spark, find_shards(spark, location), by_name=True)


def read_partitions(
    spark: SparkSession, path: str, partition_dirs: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given ``name=value`` partitions of a table. With none given, the result is empty."""
    options = {"basePath": path} if partition_dirs else {}
    partition_paths = (
        storage.literal(storage.join(path, name)) for name in partition_dirs
    )
    return (
        spark.read.schema(schema)
        .options(**options)
        .parquet(*partition_paths)
        .select(schema.names)
    )


def _parse_partition_layout(file: str) -> tuple[str | None, tuple[str, ...]]:
    """Return the base path and partition column names of a file under ``name=value`` directories."""
    match = _PARTITIONED_PATH_PATTERN.fullmatch(file)
    if not match or not match["folders"]:
        return None, ()
    return match["base"], tuple(re.findall(r"/([^/=]+)=", match["folders"]))


def _group_by_schema(
    spark: SparkSession, paths: Sequence[str]
) -> dict[StructType, list[str]]:
    """Split files into a small number of groups that can each be read with one schema.

    Spark merges footer schemas in parallel, but fails if a column's type differs between files.
    Files with the same types tend to be adjacent, so bisecting the list separates them quickly.
    """
    try:
        reader = spark.read.options(mergeSchema=True, recursiveFileLookup=True)
        return {reader.parquet(*paths).schema: list(paths)}
    except (Py4JJavaError, PySparkException) as error:
        if len(paths) == 1 or "CANNOT_MERGE" not in str(error):
            raise
    paths_by_schema = defaultdict(list)
    for half in (paths[: len(paths) // 2], paths[len(paths) // 2 :]):
        for schema, group_paths in _group_by_schema(spark, half).items():
            paths_by_schema[schema] += group_paths
    return paths_by_schema
