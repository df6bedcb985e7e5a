"""Statistics for one side of a join: its uncompressed size, and hot keys too large for one task."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from webgloss.operators.columns import column
from webgloss.session import MAX_HOT_KEYS, ROWS_PER_TASK, materialise, get_threshold
from webgloss.sources.storage import is_simple_scan

log = logging.getLogger(__name__)

# In-memory size of a value, excluding any variable-length data.
BYTES_PER_VALUE = 16
_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)

_SAMPLED_ROWS_PER_TASK = 100


class TableStats(NamedTuple):
    """Statistics returned by ``measure_table``.

    Attributes:
        bytes: the in-memory size of the rows. File size is not a reliable proxy, since repeated
            values can compress by an arbitrary ratio.
        hot_keys: a small table of hot keys (``_hot``, a struct) and the number of salt buckets for
            each (``_shares``); ``None`` if there are no hot keys.
    """

    rows: int
    bytes: int
    hot_keys: DataFrame | None


def stored_and_measured(
    table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, TableStats]:
    """Materialise the table unless it is already a simple scan, and return it with its stats."""
    size_aggs = F.count("*").alias("rows"), F.zeroifnull(
        F.sum(_estimate_row_bytes(table))
    ).alias("bytes")
    if not is_simple_scan(table):
        observation = Observation()
        table = materialise(table.observe(observation, *size_aggs), "join-input")
        if observation.get["rows"] <= get_threshold(table.sparkSession, ROWS_PER_TASK):
            return table, TableStats(**observation.get, hot_keys=None)
    return table, (
        measure_table(table, keys)
        if keys
        else TableStats(*table.agg(*size_aggs).first(), hot_keys=None)
    )


def measure_table(table: DataFrame, keys: Sequence[str]) -> TableStats:
    """Compute a table's exact row and byte counts and estimate its hot keys in a single pass.

    Only a sample of the rows is grouped by key. The rest are aggregated map-side into a single
    null-key group, so very little data is shuffled.
    """
    spark = table.sparkSession
    rows_per_task = get_threshold(spark, ROWS_PER_TASK)
    sampled_per_task = min(rows_per_task, _SAMPLED_ROWS_PER_TASK)
    is_sampled = F.rand(seed=0) * rows_per_task < sampled_per_task
    key_fields = [
        StructField(f"key{i}", table.schema[name].dataType)
        for i, name in enumerate(keys)
    ]
    key_struct = F.struct(*map(column, keys)).cast(StructType(key_fields))
    groups = (
        table.select(
            F.when(is_sampled, key_struct), F.lit(1), _estimate_row_bytes(table)
        )
        .toDF("_hot", "rows", "bytes")
        .rollup("_hot")
        .agg(F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes"))
        .filter(F.col("_hot").isNull() | (F.col("rows") > sampled_per_task))
    )
    # Allow for two groups that are not keys: the grand total and the unsampled rows.
    max_groups = get_threshold(spark, MAX_HOT_KEYS) + 2
    top_groups = groups.orderBy(F.desc("rows")).limit(max_groups).toArrow()
    if len(top_groups) == max_groups:
        log.warning(
            "a join has %s hot keys or more; only the hottest are salted", MAX_HOT_KEYS
        )
    # The largest group of a rollup is its grand total.
    num_rows, num_bytes = (
        max(top_groups[name].to_pylist(), default=0) for name in ("rows", "bytes")
    )

    hot_keys = top_groups.drop_null()
    if not len(hot_keys):
        return TableStats(num_rows, num_bytes, None)
    num_buckets = F.ceil(F.col("rows") / sampled_per_task).alias("_shares")
    return TableStats(
        num_rows,
        num_bytes,
        spark.createDataFrame(hot_keys, groups.schema).select("_hot", num_buckets),
    )


def _estimate_row_bytes(table: DataFrame) -> Column:
    variable_width_cols = [
        field.name
        for field in table.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    byte_lengths = (
        F.zeroifnull(F.octet_length(column(name).cast("string")))
        for name in variable_width_cols
    )
    return sum(byte_lengths, F.lit(BYTES_PER_VALUE * len(table.columns)))
