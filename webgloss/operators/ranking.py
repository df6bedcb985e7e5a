"""Select the first, last or top N rows, overall or per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webgloss.operators.columns import column

_TOP_ROWS_BUCKETS = 256


def ascending(*names: str) -> list[Column]:
    """Return ascending sort expressions with nulls last; Spark's default puts them first."""
    return [column(name).asc_nulls_last() for name in names]


def top_rows(table: DataFrame, n: int, order_by: Column) -> DataFrame:
    """Return the top ``n`` rows in order, breaking ties by the columns from left to right.

    Each task keeps only its own top rows, which avoids a global sort.
    """
    return table.orderBy(order_by, *ascending(*table.columns)).limit(n)


def top_rows_per_key(
    table: DataFrame,
    key: str,
    n: int,
    order_by: Sequence[Column],
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows of each key, with their 1-based rank in ``rank_col``.

    For small ``n``, Spark applies a window group limit before the shuffle, so hot keys do not cause
    skew. Above Spark's threshold for that optimisation, each key is first ranked within salt
    buckets to get the same effect.
    """

    def take_top_n(df: DataFrame, *partition_cols: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)

    if n > int(
        table.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted = table.withColumn("_share", F.spark_partition_id() % _TOP_ROWS_BUCKETS)
        table = take_top_n(salted, key, "_share").drop("_share", rank_col)
    return take_top_n(table, key)


def keep_first(
    table: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return the row with the smallest ``order_by`` for each key, plus any group aggregates."""
    return _keep_one_per_key(F.min_by, table, keys, order_by, aggregates)


def keep_last(
    table: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key; nulls sort lowest."""
    return _keep_one_per_key(F.max_by, table, keys, order_by, aggregates)


def _keep_one_per_key(
    agg_func: Callable[[Column, Column], Column],
    table: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    # Use an aggregate rather than a window, so each task shuffles only one candidate per key.
    key_names = [key for key in keys if isinstance(key, str)]
    value_struct = F.struct(*(name for name in table.columns if name not in key_names))
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    deduplicated = table.groupBy(*keys).agg(
        agg_func(value_struct, F.struct(*order_by)).alias("_kept"), *agg_exprs
    )
    output_cols = (
        name if name in key_names else f"_kept.{name}" for name in table.columns
    )
    return deduplicated.select(*output_cols, *aggregates)
