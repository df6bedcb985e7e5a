"""Write tables as Parquet, CSV, TSV and JSON Lines.

Every sink writes a directory of part files in parallel. Existing output is never overwritten.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
)

from webgloss.operators.columns import column, make_names_unique
from webgloss.session import REPARTITION_BYTES, get_threshold
from webgloss.sources import storage

# RFC 4180 quoting with no trimming. Null is written as an empty field and an empty string as "".
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_WRITE_OPTIONS = CSV_DIALECT | {
    "header": True,
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
JSON_OPTIONS = {
    "ignoreNullFields": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# By default Spark also reads "" as null. With a null sentinel that never occurs in text (U+FFFF is
# a Unicode noncharacter), only an unquoted empty field is read as null.
PRESERVE_EMPTY_STRING_OPTIONS = {"nullValue": "\uffff"}

TEXT_FORMATS = ("csv", "tsv", "json")

_CSV_ROUND_TRIP_TYPES = (
    StringType,
    NumericType,
    BooleanType,
    DateType,
    TimestampNTZType,
)
_TYPES_TO_STRINGIFY = (ArrayType, MapType, StructType, NullType)

SortOrder = Sequence[Column | str]


class WriteResult(NamedTuple):
    """A table read back from its output files, and the metrics observed during the write."""

    table: DataFrame
    figures: dict[str, Any]


def repartition_for_write(
    table: DataFrame, sort_by: SortOrder = (), folders: Sequence[str] = ()
) -> DataFrame:
    """Repartition rows before a write to avoid very small or very large files.

    When sorting, the source partition ID is added as the last sort key. This lets the range
    partitioner split a skewed key, or a run of identical rows, that is too large for one task.

    Without a sort, every task writes one file per output partition that it has rows for. A shuffle
    to avoid this only pays off for large inputs, which have many tasks.
    """
    if sort_by:
        salted_df = table.withColumn("_origin", F.spark_partition_id())
        return salted_df.orderBy(*map(column, folders), *sort_by, "_origin").drop(
            "_origin"
        )
    if folders and storage.estimate_input_bytes(table) >= get_threshold(
        table.sparkSession, REPARTITION_BYTES
    ):
        return table.hint("rebalance", *map(column, folders))
    return table


def write_parquet(
    table: DataFrame,
    path: str,
    *,
    sort_by: SortOrder = (),
    partition_by: Sequence[str] = (),
    counts: Mapping[str, Column] | None = None,
    omit: Sequence[str] = (),
) -> WriteResult:
    """Write Parquet, globally sorted by ``sort_by`` so that readers can skip data by key range.

    ``counts`` are aggregate metrics observed during the write, without an extra pass; ``rows`` is
    always included. Columns in ``omit`` are available to these metrics but are not written.
    """
    metrics = {"rows": F.count("*"), **(counts or {})}
    observation = Observation()
    output_df = (
        repartition_for_write(table, sort_by, partition_by)
        .observe(observation, *(metric.alias(name) for name, metric in metrics.items()))
        .drop(*omit)
    )
    output_df.write.partitionBy(*partition_by).parquet(path)
    written_df = table.sparkSession.read.schema(output_df.schema).parquet(
        storage.literal(path)
    )
    return WriteResult(
        written_df.select(*map(column, output_df.columns)), observation.get
    )


def append_parquet(
    table: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Append to a Parquet table. Concurrent writers are not supported."""
    # A killed write leaves its finished tasks' files in _temporary, and the next would commit them.
    storage.quarantine_incomplete_output(table.sparkSession, path, "_temporary")
    repartition_for_write(table, folders=partition_by).write.partitionBy(
        *partition_by
    ).parquet(path, "append")


def list_relative_paths(
    written_df: DataFrame, partition_by: Sequence[str]
) -> list[str]:
    """Return the sorted paths of a written table's files, relative to the table root."""
    depth = len(partition_by) + 1
    return sorted(
        unquote("/".join(file.split("/")[-depth:])) for file in written_df.inputFiles()
    )


def write_manifest(spark: SparkSession, paths: Iterable[str], manifest: str) -> None:
    """Write a manifest with one file path per line, so that readers can skip directory listing."""
    storage.write_text(spark, manifest, "".join(f"{path}\n" for path in paths))


def stringify_complex_columns(table: DataFrame) -> DataFrame:
    """Cast arrays (as ``[a, b]``), maps, structs and null-typed columns to strings."""
    complex_cols = [
        field.name
        for field in table.schema
        if isinstance(field.dataType, _TYPES_TO_STRINGIFY)
    ]
    return table.withColumns(
        {name: column(name).cast("string") for name in complex_cols}
    )


def write_csv(
    table: DataFrame,
    path: str,
    *,
    sort_by: SortOrder = (),
    split_by: str | None = None,
    expected: Iterable[str] = (),
    sep: str = ",",
) -> DataFrame:
    """Write CSV with a header, and return the rows that were written.

    With ``split_by``, the output is partitioned into ``column=value`` directories in a single pass;
    ``expected`` values with no rows get a header-only file. If the data round-trips through CSV
    losslessly, the returned DataFrame reads from the new files to avoid recomputation.
    """
    spark = table.sparkSession
    table = table.toDF(*make_names_unique(table.columns))
    partition_cols = [split_by] if split_by else []
    header = [name for name in table.columns if name != split_by]
    writer = stringify_complex_columns(
        repartition_for_write(table, sort_by, partition_cols)
    ).write.partitionBy(*partition_cols)
    writer.options(**CSV_WRITE_OPTIONS, sep=sep).csv(path)

    for value in expected:
        partition_path = storage.join(
            path, storage.format_partition_dir(split_by, value)
        )
        if not storage.exists(spark, partition_path):
            storage.write_text(
                spark,
                storage.join(partition_path, "part-00000.csv"),
                _format_csv_line(header, sep),
            )

    # A single column does not round-trip: a null is written as a blank line, which readers skip.
    if len(header) < 2 or not all(
        isinstance(f.dataType, _CSV_ROUND_TRIP_TYPES) for f in table.schema
    ):
        return table
    reader = spark.read.schema(table.schema).options(
        **CSV_WRITE_OPTIONS, **PRESERVE_EMPTY_STRING_OPTIONS
    )
    written_df = reader.csv(storage.literal(path), sep=sep, multiLine=True)
    return written_df.select(*map(column, table.columns))


def _format_csv_line(fields: Sequence[str], sep: str) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=sep, lineterminator="\n").writerow(fields)
    return buffer.getvalue()


def write_json(table: DataFrame, path: str) -> DataFrame:
    """Write UTF-8 JSON Lines, and return the rows read back from the output."""
    table.write.options(**JSON_OPTIONS).json(path)
    reader = table.sparkSession.read.schema(table.schema).options(**JSON_OPTIONS)
    return reader.json(storage.literal(path))


def write_copy(table: DataFrame, path: str, text_format: str) -> DataFrame:
    """Write a table in one of ``TEXT_FORMATS``, and return the rows that were written."""
    if text_format == "json":
        return write_json(table, path)
    return write_csv(
        stringify_complex_columns(table),
        path,
        sep={"csv": ",", "tsv": "\t"}[text_format],
    )
