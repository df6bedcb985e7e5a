"""Translate common syntax from other SQL dialects to Spark SQL, so that actions can use it.

Spark SQL rejects the first three forms and would silently misinterpret the last:

* ``flag = 1`` and ``flag = 0`` for a boolean column;
* ``len(tags)`` for an array column;
* ``list_contains(tags, tag)``;
* ``"Domain type"`` as a quoted column name rather than a string literal.
"""

from __future__ import annotations

import re

from pyspark.sql.types import ArrayType, BooleanType, DataType, StructType

from webgloss.operators.columns import quoted

_SHORTHAND = re.compile(
    r"""
      '(?:[^'\\]|\\.)*' | `[^`]*` | --[^\n]*   # left as they are
    | \b(?P<flag>\w+)(?P<equals>\s*(?:=|!=|<>)\s*)(?P<bit>[01])\b(?!\.)
    | \blen\(\s*(?P<list>\w+)\s*\)
    | \b(?P<has>list_contains)\(
    | "(?P<name>[^"]*)"
    """,
    re.IGNORECASE | re.VERBOSE,
)


def expand_shorthands(sql: str, schema: StructType) -> str:
    """Rewrite shorthands as Spark SQL, using the input table's schema to resolve columns."""
    column_types = {field.name.lower(): field.dataType for field in schema}

    def is_column(name: str | None, expected_type: type = DataType) -> bool:
        return name is not None and isinstance(
            column_types.get(name.lower()), expected_type
        )

    def expand(match: re.Match) -> str:
        if is_column(match["flag"], BooleanType):
            return (
                match["flag"]
                + match["equals"]
                + ("true" if match["bit"] == "1" else "false")
            )
        if is_column(match["list"], ArrayType):
            return f"array_size({match['list']})"
        if is_column(match["name"]):
            return quoted(match["name"])
        return "array_contains(" if match["has"] else match[0]

    return _SHORTHAND.sub(expand, sql)
