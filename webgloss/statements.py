"""Reference implementations of the jobs, written as DuckDB SQL over the input tables.

The statements live in ``sql`` directories next to the job code. Each is a concise specification of
what a job computes, with no regard for scale, and the tests compare each job's output against it.
A statement can reference another by name, and can call the macros in ``functions/sql`` on a column.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
_EXPRESSION_FILES = {
    file.stem: file for file in _SQL_FILES if file.parts[-3] == "functions"
}
STATEMENT_FILES = {
    file.stem: file for file in _SQL_FILES if file.parts[-3] != "functions"
}

_FUNCTION_CALL_PATTERN = re.compile(rf"\b({'|'.join(_EXPRESSION_FILES)})\(([^(),]+)\)")
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def build_statement(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _inline_expressions(STATEMENT_FILES[cte_name].read_text(encoding="utf-8"))
        for table in _TABLE_REFERENCE_PATTERN.findall(sql):
            if table in STATEMENT_FILES and table not in ctes:
                add_cte(table)
        ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


def _inline_expressions(sql: str) -> str:
    def expand_call(match: re.Match) -> str:
        body = re.sub(
            r"(?m)^--.*\n", "", _EXPRESSION_FILES[match[1]].read_text(encoding="utf-8")
        )
        return f"({_inline_expressions(body.strip().replace('$1', match[2]))})"

    return _FUNCTION_CALL_PATTERN.sub(expand_call, sql)
