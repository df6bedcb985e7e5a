"""Run an action's SQL template against the joined table.

The template and its ``columns`` and ``where`` parts are SQL written by the spec's author. Arguments
are supplied by the user and are never treated as SQL: each one is bound as a query parameter.

``{argv}``
    The current argument, converted to a host key if the action requests it.
``{and_tld}``
    For host keys, an extra predicate on ``url_host_tld`` that improves data skipping.
``{arg1}``, ``{arg2}``, ...
    The raw arguments by position.

Ascending sorts default to ``NULLS LAST``, so that unmatched rows don't rank first.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from webgloss.operators.columns import make_names_unique
from webgloss.operators.lookup import parse_lookup_keys
from webgloss.plans.clauses import with_nulls_last, strip_comments
from webgloss.plans.shorthands import expand_shorthands
from webgloss.plans.specs import ActionSpec, SpecError

_PLACEHOLDER = re.compile(r"\{(argv|and_tld|arg[0-9]+)\}")
_QUOTED_OR_PLACEHOLDER = re.compile(
    rf"(?P<like>\b(?i:I?LIKE)\s+)?'(?P<text>(?:[^'\\]|\\.|'')*)'|{_PLACEHOLDER.pattern}",
    re.DOTALL,
)
_NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?")
_TRAILING_LIMIT = re.compile(r"\s+LIMIT\s+[0-9]+\Z", re.IGNORECASE)
_LEADING_WITH = re.compile(r"\s*WITH(?:\s+RECURSIVE)?\s", re.IGNORECASE)


def run_action(
    joined: DataFrame, action: ActionSpec, arguments: Sequence[str] = ()
) -> dict[str | None, DataFrame]:
    """Return a lazy result per distinct argument, keyed by ``None`` if there are no arguments."""
    values_by_arg = resolve_placeholder_values(joined.sparkSession, action, arguments)
    return {
        arg: _build_query(joined, action, values)
        for arg, values in values_by_arg.items()
    }


def resolve_placeholder_values(
    spark: SparkSession, action: ActionSpec, arguments: Sequence[str]
) -> dict[str | None, dict[str, str]]:
    """Return the placeholder values for each distinct argument."""
    action.check_arguments(arguments)
    if not arguments:
        return {None: {}}
    positional = {
        f"arg{position}": arg for position, arg in enumerate(arguments, start=1)
    }
    if action.keys_arguments:
        arguments = parse_lookup_keys(spark, arguments)
    return {arg: positional | {"argv": arg} for arg in arguments}


def _build_query(
    joined: DataFrame, action: ActionSpec, values: Mapping[str, str]
) -> DataFrame:
    parameters: dict[str, str | Decimal] = {}

    def add_parameter(value: str | Decimal) -> str:
        name = f"value{len(parameters)}"
        parameters[name] = value
        return f":{name}"

    with_tld = action.adds_tld_to(joined.columns)
    where = bind_placeholders(
        strip_comments(action.where), values, add_parameter, with_tld
    )
    clauses = {"{columns}": strip_comments(action.columns), "{where}": where}
    sql = re.sub(
        r"\{columns\}|\{where\}", lambda m: clauses[m[0]], strip_comments(action.sql)
    )
    sql = expand_shorthands(sql.rstrip("; \t\r\n"), joined.schema)
    sql = with_nulls_last(_TRAILING_LIMIT.sub("", sql) if action.row_limit else sql)

    # Expose "joined" as a CTE over a unique temp view, so queries sharing a session can't collide.
    spark = joined.sparkSession
    view = f"joined_{uuid.uuid4().hex}"
    cte_match = _LEADING_WITH.match(sql)
    head, body = (
        (cte_match[0], ", " + sql[cte_match.end() :]) if cte_match else ("WITH ", sql)
    )
    joined.createTempView(view)
    try:
        result = spark.sql(
            f"{head}joined AS (SELECT * FROM {view})\n{body}", args=parameters
        )
    finally:
        spark.catalog.dropTempView(view)
    result = result.toDF(*make_names_unique(result.columns))
    return result.limit(action.row_limit) if action.row_limit else result


def bind_placeholders(
    condition: str,
    values: Mapping[str, str],
    render_value: Callable[[str | Decimal], str],
    with_tld: bool = False,
) -> str:
    """Replace each placeholder in a condition with the SQL that ``render_value`` returns for it.

    A string literal containing placeholders is bound as a single string. After ``LIKE``, ``%`` and
    ``_`` in the argument are escaped. An unquoted placeholder is bound as a number if it is numeric.
    """

    def get_value(name: str) -> str:
        if name not in values:
            raise SpecError(
                f"the action uses {{{name}}}, but no such argument was given"
            )
        return values[name]

    def bind(match: re.Match) -> str:
        if match["text"] is not None:
            # Splitting on the capture group puts the placeholder names at the odd indices.
            parts = _PLACEHOLDER.split(_unescape_literal(match["text"]))
            if len(parts) == 1:
                return match[0]
            escape = _escape_like if match["like"] else str
            parts[1::2] = [escape(get_value(name)) for name in parts[1::2]]
            return (match["like"] or "") + render_value("".join(parts))
        if match[0] != "{and_tld}":
            value = get_value(match[0][1:-1])
            return render_value(Decimal(value) if _NUMBER.fullmatch(value) else value)
        if with_tld:
            return f" AND url_host_tld = {render_value(get_value('argv').partition(',')[0])}"
        return ""

    return _QUOTED_OR_PLACEHOLDER.sub(bind, condition)


def _unescape_literal(literal: str) -> str:
    """Unescape quotes and backslashes in the body of a SQL string literal."""
    return re.sub(r"''|\\(['\\])", lambda match: match[1] or "'", literal)


def _escape_like(text: str) -> str:
    return re.sub(r"[\\%_]", r"\\\g<0>", text)
