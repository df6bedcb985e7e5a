"""Merge multiple annotations into one table."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webgloss.operators.columns import to_name_list, resolve_names, make_names_unique
from webgloss.operators.joins import equi_join
from webgloss.operators.measuring import stored_and_measured
from webgloss.session import BROADCAST_BYTES, get_threshold

JOIN_TYPES = {"inner": "inner", "left": "left", "right": "right", "outer": "full"}
MERGE_KINDS = (*JOIN_TYPES, "cross")

_CROSS_JOIN_BLOCK_BYTES = 2**20


@dataclass(frozen=True)
class MergeInput:
    """An input table for a merge, with its options.

    Attributes:
        prefix: prepended to the name of each non-key column.
        keys: join keys that override the merge's for this input; the first input must also have
            these columns.
        exclude: columns to omit from the output.
    """

    table: DataFrame
    prefix: str = ""
    keys: Sequence[str] = ()
    exclude: Sequence[str] = ()


def merge(
    inputs: Sequence[MergeInput | DataFrame],
    keys: str | Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Merge two or more annotations, joining each to the result of the preceding ones.

    The key columns appear once, at the front, coalesced across the inputs. The other columns follow
    in input order; duplicate names get the suffix ``_1``, ``_2``, ... Null keys never match, and
    duplicate keys produce one row per combination.

    ``how`` is ``inner``, ``left``, ``right``, ``outer`` (full) or ``cross``. A cross merge has no
    keys: it repeats the first input for every row of the others, so put the largest input first.
    """
    if how not in MERGE_KINDS:
        raise ValueError(
            f"unknown merge kind {how!r}; choose from {', '.join(MERGE_KINDS)}"
        )
    if len(inputs) < 2:
        raise ValueError("a merge needs at least two inputs")
    first, *others = (
        _MergeInput(
            position,
            item if isinstance(item, MergeInput) else MergeInput(item),
            keys,
            how,
        )
        for position, item in enumerate(inputs, start=1)
    )

    merged = first.table
    for merge_input in others:
        if how == "cross":
            merged = _cross_join(merged, merge_input.table)
        else:
            merged = _match(merged, first, merge_input, JOIN_TYPES[how])

    column_mapping = dict(zip(first.internal(first.keys), first.keys))
    for merge_input in (first, *others):
        column_mapping |= merge_input.payload()
    output_names = make_names_unique(column_mapping.values())
    return merged.select(
        *(F.col(old).alias(new) for old, new in zip(column_mapping, output_names))
    )


class _MergeInput:
    """A merge input whose columns are renamed internally to avoid name collisions in the joins."""

    def __init__(
        self, position: int, source: MergeInput, keys: str | Sequence[str], how: str
    ):
        self._source = source
        self._role = f"input {position}"
        self._internal = {
            name: f"_in{position}_{i}" for i, name in enumerate(source.table.columns)
        }
        self.table = source.table.toDF(*self._internal.values())
        self.keys = [] if how == "cross" else self._resolve(source.keys or keys)
        if how != "cross" and not self.keys:
            raise ValueError(f"{self._role} has no merge keys")

    def _resolve(self, names: str | Sequence[str]) -> list[str]:
        return resolve_names(self._source.table, to_name_list(names), self._role)

    def internal(self, names: Sequence[str]) -> list[str]:
        return [self._internal[name] for name in self._resolve(names)]

    def payload(self) -> dict[str, str]:
        """Map internal names to output names for the non-key columns that are not excluded."""
        excluded = {
            name.lower() for name in (*self.keys, *to_name_list(self._source.exclude))
        }
        return {
            internal_name: self._source.prefix + name
            for name, internal_name in self._internal.items()
            if name.lower() not in excluded
        }


def _match(
    merged: DataFrame, first: _MergeInput, other: _MergeInput, join_type: str
) -> DataFrame:
    left_keys = first.internal(other.keys)
    right_keys = other.internal(other.keys)
    joined = equi_join(merged, other.table, left_keys, right_keys, join_type)
    if join_type in ("inner", "left"):
        return joined
    return joined.withColumns(
        {a: F.coalesce(a, b) for a, b in zip(left_keys, right_keys)}
    )


def _cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cross join two tables, broadcasting ``right`` if it fits, else splitting it into blocks."""
    right, stats = stored_and_measured(right, keys=())
    can_broadcast = stats.bytes <= get_threshold(left.sparkSession, BROADCAST_BYTES)
    num_blocks = (
        1 if can_broadcast else math.ceil(stats.bytes / _CROSS_JOIN_BLOCK_BYTES)
    )
    right_blocks = right.withColumn(
        "_block", F.monotonically_increasing_id() % num_blocks
    )
    replicated = left.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    return replicated.join(
        right_blocks.hint("broadcast" if can_broadcast else "merge"), "_block"
    ).drop("_block")
