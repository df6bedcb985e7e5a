"""Push an action's predicates down to each table before it is fetched, profiled or joined.

Spark's own predicate pushdown only works within a single plan. Profiling an annotation and selecting
the remote files to fetch both happen before that plan exists.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webgloss.functions.text import all_of, any_of
from webgloss.operators.columns import column
from webgloss.plans.actions import bind_placeholders, resolve_placeholder_values
from webgloss.plans.clauses import (
    split_conjuncts,
    mask_quotes_and_comments,
    strip_comments,
)
from webgloss.plans.shorthands import expand_shorthands
from webgloss.plans.specs import ActionSpec
from webgloss.sources import storage

_IDENTIFIER = re.compile(
    r"""'(?:[^'\\]|\\.)*'|`((?:[^`]|``)*)`|"([^"]*)"|(\w+)""", re.DOTALL
)


class RowFilter:
    """An action's ``where`` predicate across all arguments; a no-op unless it is a plain select."""

    def __init__(self, joined: DataFrame, action: ActionSpec, arguments: Sequence[str]):
        """``joined`` supplies the schema; its rows are never read."""
        self._names = {name.lower() for name in joined.columns}
        self._per_argument: list[list[str]] = []
        if not action.is_plain_select:
            return
        for values in resolve_placeholder_values(
            joined.sparkSession, action, arguments
        ).values():
            with_tld = action.adds_tld_to(joined.columns)
            where = bind_placeholders(
                strip_comments(action.where), values, _to_sql_literal, with_tld
            )
            self._per_argument.append(
                split_conjuncts(expand_shorthands(where, joined.schema))
            )

    def narrow(
        self, df: DataFrame, own_names: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Filter ``df``. ``own_names`` maps joined column names to their names in ``df``."""
        available = {name.lower() for name in df.columns}
        own_names = (
            {name: name for name in df.columns} if own_names is None else own_names
        )
        renamed = (
            column(src).alias(dst)
            for dst, src in own_names.items()
            if src.lower() in available
        )
        temp_names = {f"_own{i}": name for i, name in enumerate(df.columns)}
        aliased_df = df.select(
            *renamed, *(column(src).alias(dst) for dst, src in temp_names.items())
        )
        if (condition := self._condition_on(aliased_df)) is None:
            return df
        return aliased_df.filter(condition).select(*temp_names).toDF(*df.columns)

    def drops_unmatched(self, added_df: DataFrame) -> bool:
        """Return whether the filter rejects every row whose ``added_df`` columns are all null."""
        nulls = (
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in added_df.schema
        )
        null_row_df = added_df.sparkSession.range(1, numPartitions=1).select(*nulls)
        condition = self._condition_on(null_row_df)
        return condition is not None and null_row_df.filter(condition).isEmpty()

    def _condition_on(self, df: DataFrame) -> Column | None:
        """Return the predicate that can be pushed down to ``df``, ORed across arguments, if any."""
        available = {name.lower() for name in df.columns}
        pushable = [
            [c for c in conjuncts if self._names_in(c) <= available]
            for conjuncts in self._per_argument
        ]
        if not pushable or not all(pushable):
            return None
        distinct = dict.fromkeys(map(tuple, pushable))
        condition = any_of(all_of(map(F.expr, conjuncts)) for conjuncts in distinct)
        try:
            return condition if storage.is_deterministic(df.filter(condition)) else None
        except AnalysisException:
            # Skip pushdown; an invalid predicate is reported when the action runs.
            return None

    def _names_in(self, condition: str) -> set[str]:
        """Return the columns a condition may reference, or all columns if it has a subquery."""
        if re.search(r"\bSELECT\b", mask_quotes_and_comments(condition), re.IGNORECASE):
            return self._names
        identifiers = (
            "".join(groups).replace("``", "`").lower()
            for groups in _IDENTIFIER.findall(condition)
        )
        return self._names.intersection(identifiers)


def _to_sql_literal(value: str | Decimal) -> str:
    """Render a value as a SQL literal. Strings are hex-encoded to prevent SQL injection."""
    return (
        f"({value:f}BD)"
        if isinstance(value, Decimal)
        else f"string(X'{value.encode().hex()}')"
    )
