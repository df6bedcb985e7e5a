"""Compute the top N rows of a join without materialising the full join."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webgloss.operators.annotate import annotate
from webgloss.operators.ranking import ascending, top_rows, top_rows_per_key
from webgloss.session import materialise, materialise_if_needed


def top_joined_rows(
    index: DataFrame,
    annotation: DataFrame,
    on: str,
    by: str,
    count: int,
    *,
    descending: bool = False,
    with_details: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the top ``count`` rows of the inner join, ordered by the annotation column ``by``.

    Ties are broken by the columns from left to right. ``with_details`` can join extra columns onto
    the candidate annotation rows. It receives those rows and the candidate index rows.

    A join key can be heavily skewed on both sides, e.g. a platform with many hosts and many
    duplicate list entries. Each index row is therefore first joined to only the best value for its
    key, which is enough to select the candidates. Only those are joined to all their matches.
    """
    sort_order = F.desc_nulls_last(by) if descending else F.asc_nulls_last(by)
    annotation = materialise_if_needed(annotation, "ranked-annotation")
    best_per_key = annotation.groupBy(on).agg(
        (F.max if descending else F.min)(by).alias(by)
    )
    with_best = annotate(index, best_per_key, on, required=True)
    row_number = F.row_number().over(
        Window.partitionBy(on).orderBy(*ascending(*index.columns))
    )
    candidates = top_rows(with_best, count, sort_order).select(
        *index.columns, row_number.alias("_row")
    )
    candidates = materialise(candidates, "leading-rows")

    matches = annotation.join(F.broadcast(candidates.select(on)), on, "left_semi")
    if with_details:
        matches = with_details(matches, candidates)
    match_order = [sort_order, *ascending(*matches.columns)]
    ranked_matches = top_rows_per_key(matches, on, count, match_order, "_match")

    # Within a key, at least i * j - 1 pairs sort before the pair of row i and match j.
    can_reach_top = F.col("_row").cast("bigint") * F.col("_match") <= count
    pairs = annotate(
        candidates, ranked_matches, on, required=True, prepare=False
    ).filter(can_reach_top)
    return top_rows(pairs.drop("_row", "_match"), count, sort_order)
