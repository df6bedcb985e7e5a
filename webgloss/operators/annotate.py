"""Join an annotation onto an index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from webgloss.operators.columns import (
    to_name_list,
    column,
    resolve_names,
    make_names_unique,
)
from webgloss.operators.joins import equi_join, prefilter_for_join
from webgloss.session import materialise_if_needed


def annotate(
    index: DataFrame,
    annotation: DataFrame,
    on: str | Sequence[str],
    columns: str | Sequence[str] | None = None,
    *,
    annotation_on: str | Sequence[str] | None = None,
    prefix: str = "",
    required: bool = False,
    prepare: bool = True,
) -> DataFrame:
    """Add columns of ``annotation`` to the rows of ``index`` with matching join keys.

    The result has the index's columns in their original order, followed by the added columns. Null
    keys never match, and duplicate keys in the annotation produce one row per match. Calls can be
    chained, and a later call may join on a column added by an earlier one.

    Args:
        on: the index's join key columns.
        columns: the columns to add; defaults to all non-key columns. Include a key column to get a
            match indicator.
        annotation_on: the annotation's join key columns, if named differently; paired by position.
        prefix: prepended to each added column name. Names that still collide get the suffix ``_1``,
            ``_2``, ...
        required: drop unmatched index rows (inner join) instead of filling them with nulls.
        prepare: measure the annotation before a large join; see :mod:`webgloss.operators.joins`.
            Disable this when a downstream filter will read only a small fraction of it.
    """
    index_keys = resolve_names(index, to_name_list(on), "the index")
    keys = resolve_names(
        annotation, to_name_list(annotation_on or on), "the annotation"
    )
    if not keys or len(keys) != len(index_keys):
        raise ValueError(
            f"need equally many keys on both sides, but got {index_keys} and {keys}"
        )
    if columns is None:
        columns = [name for name in annotation.columns if name not in keys]
    value_cols = to_name_list(columns)
    resolve_names(annotation, value_cols, "the annotation")

    output_cols = make_names_unique(
        index.columns + [prefix + name for name in value_cols]
    )[len(index.columns) :]
    temp_keys = [f"_annotation_key{i}" for i in range(len(keys))]
    right = annotation.select(
        *(
            column(old).alias(new)
            for old, new in zip(keys + value_cols, temp_keys + output_cols)
        )
    )
    how = "inner" if required else "left"
    return equi_join(index, right, index_keys, temp_keys, how, prepare=prepare).drop(
        *temp_keys
    )


def annotate_small_table(
    table: DataFrame,
    annotation: DataFrame,
    on: Sequence[str],
    *,
    required: bool = False,
) -> DataFrame:
    """Annotate a table that is expected to be small, such as the result of a lookup.

    If it is small, the annotation is filtered to its keys during the scan, avoiding a full shuffle.
    """
    table = materialise_if_needed(table, "few-rows")
    return annotate(
        table, prefilter_for_join(annotation, table, on), on, required=required
    )
