"""The equi-join used by ``annotate`` and ``merge``, optimised for a large, skewed left side.

A table is broadcast only if its in-memory size is known. Small inputs are sized from Parquet
footers alone, and are shuffled when that isn't possible. For all other inputs the right side is
measured first, which is cheap compared with shuffling the left side:

1. If it is not a simple scan, it is materialised. It then reaches the join through its own
   shuffle, which Spark requires in order to split a skewed partition of the left side.
2. If it is small enough, it is broadcast, and the left side isn't shuffled at all.
3. Otherwise, if its key hashes are small enough, they are broadcast, and an inner join shuffles
   only the left rows that can match.
4. Before a shuffle, the left side's key columns are sampled, and the hot keys of both sides are
   salted. Adaptive query execution detects skew from compressed sizes, so it can miss a hot key
   whose rows compress well, and it never splits the null-supplying side of an outer join.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webgloss.functions.text import all_of
from webgloss.operators.columns import column
from webgloss.operators.measuring import (
    BYTES_PER_VALUE,
    measure_table,
    stored_and_measured,
)
from webgloss.operators.salting import JoinSide, build_join_condition, salted_join
from webgloss.session import (
    BROADCAST_BYTES,
    ROWS_PER_TASK,
    apply_defaults,
    is_small,
    get_threshold,
)
from webgloss.sources.storage import (
    get_auto_broadcast_threshold,
    estimate_size,
    estimate_input_bytes,
    is_simple_scan,
    find_source_scan,
)

# A broadcast is only worthwhile if it avoids shuffling at least this many times its own size.
_BROADCAST_SIZE_RATIO = 10


def equi_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    how: Literal["inner", "left", "right", "full"],
    *,
    prepare: bool = True,
) -> DataFrame:
    """Join two tables on keys paired by position. The tables must not share any column names.

    Args:
        prepare: if false, skip measuring and shuffle both sides regardless of their sizes.
    """
    apply_defaults(left.sparkSession)
    is_streaming = left.isStreaming or right.isStreaming
    if not prepare or is_streaming:
        return salted_join(JoinSide(left, left_keys), JoinSide(right, right_keys), how)
    if is_small(left) and is_small(right):
        if how in ("inner", "left") and _is_known_small(right):
            return left.join(
                F.broadcast(right), build_join_condition(left_keys, right_keys), how
            )
        return salted_join(JoinSide(left, left_keys), JoinSide(right, right_keys), how)
    if how in ("right", "full"):
        return salted_join(
            _detect_hot_keys(left, left_keys), _detect_hot_keys(right, right_keys), how
        )

    keys_not_null = all_of(column(key).isNotNull() for key in right_keys)
    right, stats = stored_and_measured(right.filter(keys_not_null), right_keys)
    broadcast_limit = _max_broadcast_bytes(left)
    if stats.hot_keys is None and stats.bytes <= broadcast_limit:
        return left.join(
            F.broadcast(right), build_join_condition(left_keys, right_keys), how
        )
    left, _, left_hot_keys = _detect_hot_keys(left, left_keys)
    if how == "inner" and stats.rows * BYTES_PER_VALUE <= broadcast_limit:
        left = _filter_by_key_hash(left, left_keys, right, right_keys)
    return salted_join(
        JoinSide(left, left_keys, left_hot_keys),
        JoinSide(right, right_keys, stats.hot_keys),
        how,
    )


def prefilter_for_join(
    table: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop the rows of a large table that cannot match ``other`` in a subsequent join.

    If ``other`` is small, such as a lookup result, its keys filter the table during the scan, which
    avoids a full shuffle. Otherwise the table is returned unchanged. ``other`` is also evaluated
    here, so it should be materialised.
    """
    if is_small(table) or other.count() * BYTES_PER_VALUE > _max_broadcast_bytes(table):
        return table
    return _filter_by_key_hash(table, keys, other, keys)


def _is_known_small(table: DataFrame) -> bool:
    """Return whether Parquet footers show that the table has no hot keys and can be broadcast."""
    spark, (num_rows, num_bytes) = table.sparkSession, estimate_size(table)
    fits = num_rows <= get_threshold(
        spark, ROWS_PER_TASK
    ) and num_bytes <= get_threshold(spark, BROADCAST_BYTES)
    return fits and is_simple_scan(table)


def _detect_hot_keys(table: DataFrame, keys: Sequence[str]) -> JoinSide:
    """Detect a join side's hot keys, reading only the key columns of its source scan if possible.

    Only a scan can be salted. A side produced by other joins is therefore materialised if it may
    have hot keys, and otherwise stays part of the query plan.
    """
    key_cols = [column(key) for key in dict.fromkeys(keys)]
    if (source_scan := find_source_scan(table, key_cols)) is not None:
        hot_keys = measure_table(source_scan.select(*key_cols), keys).hot_keys
        if hot_keys is None or is_simple_scan(table):
            return JoinSide(table, keys, hot_keys)
    table, stats = stored_and_measured(table, keys)
    return JoinSide(table, keys, stats.hot_keys)


def _max_broadcast_bytes(large_table: DataFrame) -> float:
    """Return the maximum number of bytes to broadcast to avoid shuffling ``large_table``."""
    spark = large_table.sparkSession
    break_even_bytes = max(
        estimate_input_bytes(large_table) / _BROADCAST_SIZE_RATIO,
        get_auto_broadcast_threshold(spark),
    )
    return min(get_threshold(spark, BROADCAST_BYTES), break_even_bytes)


def _filter_by_key_hash(
    table: DataFrame,
    keys: Sequence[str],
    small_table: DataFrame,
    small_keys: Sequence[str],
) -> DataFrame:
    """Semi-join on the broadcast key hashes of ``small_table``. The caller must check its size."""
    key_pairs = zip(keys, small_keys, strict=True)
    if any(
        table.schema[a].dataType != small_table.schema[b].dataType for a, b in key_pairs
    ):
        # Equal values of different types have different hashes.
        return table
    hashes = small_table.select(F.xxhash64(*map(column, small_keys)).alias("_key_hash"))
    hash_matches = F.xxhash64(*map(column, keys)) == F.col("_key_hash")
    return table.join(F.broadcast(hashes), hash_matches, "left_semi")
