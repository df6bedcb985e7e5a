"""Salted joins for skewed data, where one key may have more rows than a task can handle.

The rows of a hot key are distributed across several salt buckets, and the other side's rows for
that key are replicated once per bucket. The result is identical to that of an unsalted join,
including for outer joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webgloss.functions.text import all_of
from webgloss.operators.columns import column


class JoinSide(NamedTuple):
    """One side of a join: the table, its join keys, and any detected hot keys.

    A table with hot keys must be read directly from files, with no intermediate shuffle.
    """

    table: DataFrame
    keys: Sequence[str]
    hot: DataFrame | None = None


def build_join_condition(left_keys: Sequence[str], right_keys: Sequence[str]) -> Column:
    return all_of(
        column(a) == column(b) for a, b in zip(left_keys, right_keys, strict=True)
    )


def salted_join(left_side: JoinSide, right_side: JoinSide, how: str) -> DataFrame:
    """Sort-merge join two tables on keys paired by position, salting the hot keys of either side.

    The merge hint prevents Spark from choosing a broadcast join, which it would base on compressed
    file sizes and which would put a hot key's salt buckets back together.
    """
    (left, left_keys, left_hot_keys), (right, right_keys, right_hot_keys) = (
        left_side,
        right_side,
    )
    keys_match = build_join_condition(left_keys, right_keys)
    if left_hot_keys is None and right_hot_keys is None:
        return left.join(right.hint("merge"), keys_match, how)

    output_cols = left.columns + right.columns
    salt_pairs = []
    if right_hot_keys is not None:
        right = _salt_hot_keys(right, right_keys, right_hot_keys, "_right_share")
        left = _replicate_hot_keys(left, left_keys, right_hot_keys, "_left_copy")
        salt_pairs.append((F.col("_right_share"), F.col("_left_copy")))
    if left_hot_keys is not None:
        left = _salt_hot_keys(left, left_keys, left_hot_keys, "_left_share")
        right = _replicate_hot_keys(right, right_keys, left_hot_keys, "_right_copy")
        salt_pairs.append((F.col("_left_share"), F.col("_right_copy")))

    salts_match = all_of(salt == F.zeroifnull(replica) for salt, replica in salt_pairs)
    # A hot key always has rows, so a replica whose bucket is empty is not a true unmatched row.
    is_valid_row = all_of(
        replica.isNull() | salt.isNotNull() for salt, replica in salt_pairs
    )
    joined = left.join(right.hint("merge"), keys_match & salts_match, how)
    return joined.filter(is_valid_row).select(*map(column, output_cols))


def _salt_hot_keys(
    table: DataFrame, keys: Sequence[str], hot_keys: DataFrame, salt_col: str
) -> DataFrame:
    """Assign each row of a hot key to one of its salt buckets, and all other rows to bucket 0.

    Salts are assigned round-robin, so exact duplicates are spread out too. A scan always reads its
    rows in the same order, so a retried task assigns the same salts. Null keys are salted like any
    other key, since an outer join has to preserve them.
    """
    is_hot = all_of(column(key).eqNullSafe(_hot(i)) for i, key in enumerate(keys))
    return (
        table.withColumn(salt_col, F.monotonically_increasing_id())
        .join(F.broadcast(hot_keys), is_hot, "left")
        .withColumn(salt_col, F.zeroifnull(F.col(salt_col) % F.col("_shares")))
        .drop(*hot_keys.columns)
    )


def _replicate_hot_keys(
    table: DataFrame, keys: Sequence[str], hot_keys: DataFrame, replica_col: str
) -> DataFrame:
    """Replicate each hot-key row once per salt bucket and number the replicas; others get null."""
    is_hot = all_of(column(key) == _hot(i) for i, key in enumerate(keys))
    return (
        table.join(F.broadcast(hot_keys), is_hot, "left")
        .withColumn(
            replica_col, F.explode_outer(F.sequence(F.lit(0), F.col("_shares") - 1))
        )
        .drop(*hot_keys.columns)
    )


def _hot(position: int) -> Column:
    return F.col(f"_hot.key{position}")
