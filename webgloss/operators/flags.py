"""Derive boolean flag columns from labels, and aggregate them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from webgloss.operators.columns import column, make_names_unique


def pivot_flags(
    table: DataFrame, key: str, label_col: str, flag_labels: Mapping[str, str]
) -> DataFrame:
    """Pivot to one row per key, with each flag true if any of the key's rows has its label."""
    return table.groupBy(key).agg(
        *(
            F.bool_or(F.col(label_col) == label).alias(flag)
            for flag, label in flag_labels.items()
        )
    )


def with_label_flags(
    table: DataFrame, array_col: str, labels: Sequence[str], prefix: str
) -> DataFrame:
    """Add one ``<prefix><label>`` flag per label, true where ``array_col`` contains the label."""
    names = make_names_unique(table.columns + [prefix + label for label in labels])[
        len(table.columns) :
    ]
    return table.select(
        "*",
        *(
            F.array_contains(array_col, label).alias(name)
            for label, name in zip(labels, names)
        ),
    )


def get_flag_columns(table: DataFrame) -> list[str]:
    return [
        field.name for field in table.schema if isinstance(field.dataType, BooleanType)
    ]


def count_true_flags(table: DataFrame) -> dict[str, Column]:
    """Return an aggregate expression per flag column that counts the rows where it is true."""
    return {name: F.count_if(column(name)) for name in get_flag_columns(table)}


def merge_flags_by_host(annotations: Iterable[DataFrame]) -> DataFrame:
    """Merge the flags of all annotations into one row per host key, using logical OR.

    A union and a single aggregation replace a chain of full outer joins, so duplicate keys cannot
    cause fan-out.
    """
    unioned = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        (
            table.select("surt_host_name", *map(column, get_flag_columns(table)))
            for table in annotations
        ),
    )
    flags = (
        F.bool_or(column(name).eqNullSafe(True)).alias(name)
        for name in get_flag_columns(unioned)
    )
    return unioned.groupBy("surt_host_name").agg(*flags)
