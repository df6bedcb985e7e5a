"""Lightweight SQL parsing helpers for the clauses that the runner inspects or rewrites."""

from __future__ import annotations

import re
from collections.abc import Iterator

_QUOTED_OR_COMMENT = re.compile(
    r"""(?P<quoted>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`)|--[^\n]*|/\*(?!\+).*?\*/""",
    re.DOTALL,
)
_ORDER_BY = re.compile(r"\b(?:ORDER|SORT)\s+BY\b", re.IGNORECASE)
_ORDER_BY_END = (
    r"\b(?:(?:LIMIT|OFFSET)\s+(?:[0-9]|ALL\b)|(?:ROWS|RANGE)\s+(?:BETWEEN|UNBOUNDED|CURRENT|[0-9])"
    r"|WINDOW\s+\w+\s+AS\b)|\Z"
)
_HAS_NULL_ORDERING = re.compile(
    r"\S\s*\b(?:DESC|NULLS\s+(?:FIRST|LAST))\s*\Z", re.IGNORECASE
)


def strip_comments(sql: str) -> str:
    return _QUOTED_OR_COMMENT.sub(lambda match: match["quoted"] or " ", sql)


def mask_quotes_and_comments(sql: str) -> str:
    """Mask quoted text and comments so they can't match as SQL, preserving character offsets."""
    return _QUOTED_OR_COMMENT.sub(
        lambda m: (m[0][0] if m["quoted"] else " ") * len(m[0]), sql
    )


def split_conjuncts(condition: str) -> list[str]:
    """Split a condition on top-level ``AND``. A condition with a top-level ``OR`` is not split."""
    conjuncts, start, open_betweens = [], 0, 0
    for keyword in _find_top_level_matches(
        mask_quotes_and_comments(condition), r"\b(?:AND|OR|BETWEEN)\b"
    ):
        if keyword[0].upper() == "OR":
            return [condition]
        if keyword[0].upper() == "BETWEEN":
            open_betweens += 1
        elif open_betweens:
            open_betweens -= 1
        else:
            conjuncts.append(condition[start : keyword.start()])
            start = keyword.end()
    return [*conjuncts, condition[start:]]


def with_nulls_last(sql: str) -> str:
    """Add ``NULLS LAST`` to every ascending sort key that has no explicit null ordering."""
    masked_sql = mask_quotes_and_comments(sql)
    insert_offsets = []
    for clause in _ORDER_BY.finditer(masked_sql):
        start = clause.end()
        for delimiter in _find_top_level_matches(
            masked_sql, f",|{_ORDER_BY_END}", start
        ):
            if not _HAS_NULL_ORDERING.search(masked_sql[start : delimiter.start()]):
                insert_offsets.append(delimiter.start())
            if delimiter[0] != ",":
                break
            start = delimiter.end()
    for offset in sorted(insert_offsets, reverse=True):
        sql = f"{sql[:offset]} NULLS LAST {sql[offset:]}"
    return sql


def _find_top_level_matches(
    masked_sql: str, pattern: str, start: int = 0
) -> Iterator[re.Match]:
    """Yield matches outside brackets and ``CASE``, then any bracket closing the current scope."""
    nesting = r"(?P<opens>[(\[]|\bCASE\b)|(?P<closes>[)\]])|(?P<ends>\bEND\b)"
    stack = []
    for match in re.compile(f"{nesting}|{pattern}", re.IGNORECASE).finditer(
        masked_sql, start
    ):
        if match["opens"]:
            stack.append(match[0].upper())
        elif match["ends"]:
            if stack[-1:] == ["CASE"]:
                stack.pop()
        elif not stack:
            yield match
            if match["closes"]:
                return
        elif match["closes"]:
            stack.pop()
