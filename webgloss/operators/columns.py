"""Column utilities shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from webgloss.functions.keys import host_key
from webgloss.session import MAX_LABELS, get_threshold


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. The name may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return F.col(quoted(name))


def to_name_list(names: str | Iterable[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def make_names_unique(names: Iterable[str]) -> list[str]:
    """Add a suffix to duplicate names, ignoring case: ``domain``, ``domain_1``, ``domain_2``."""
    seen: set[str] = set()
    result = []
    for name in names:
        if name.lower() in seen:
            name = next(
                f"{name}_{n}" for n in count(1) if f"{name}_{n}".lower() not in seen
            )
        seen.add(name.lower())
        result.append(name)
    return result


def resolve_names(
    table: DataFrame, names: Sequence[str], description: str
) -> list[str]:
    """Resolve column names against the table's schema, case-insensitively like Spark SQL."""
    by_lowercase = {name.lower(): name for name in table.columns}
    missing = [name for name in names if name.lower() not in by_lowercase]
    if missing:
        raise ValueError(
            f"{description} has no column {', '.join(missing)}; it has {table.columns}"
        )
    return [by_lowercase[name.lower()] for name in names]


def with_columns_evaluated_once(table: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, in order, so that each is evaluated exactly once per row.

    After a plain ``withColumn``, the optimiser inlines the expression into every downstream filter
    that references the column. It cannot push such a filter through a generator, so each value is
    passed through a single-element ``explode``. Filters on other columns are still pushed down to
    the scan.
    """
    for name, expr in columns.items():
        table = table.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))
    return table


def with_host_key(table: DataFrame, domain_col: str = "domain") -> DataFrame:
    """Add ``surt_host_name`` as the first column, dropping rows whose domain has no host key."""
    keyed = with_columns_evaluated_once(
        table, surt_host_name=host_key(column(domain_col))
    )
    return keyed.filter(F.col("surt_host_name").isNotNull()).select(
        "surt_host_name", *map(column, table.columns)
    )


def collect_bounded(table: DataFrame, config_key: str, description: str) -> list[Row]:
    """Collect a small table to the driver, raising if it exceeds the configured row limit."""
    limit = get_threshold(table.sparkSession, config_key)
    rows = table.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"expected at most {limit} {description}; raise {config_key} to allow more"
        )
    return rows


def collect_distinct_labels(table: DataFrame, name: str) -> list[str]:
    """Return the sorted, distinct, non-null values of a label column such as ``crawl``."""
    labels = table.select(column(name)).dropna().distinct()
    return sorted(
        row[0] for row in collect_bounded(labels, MAX_LABELS, f"values of {name}")
    )
