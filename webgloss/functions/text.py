"""Unicode-aware string expression helpers shared by all builders."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Text = Column | str

# Unicode whitespace characters. Spark's built-in trim only removes the ASCII space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Regex flags: \s and \w are Unicode-aware, and line feed is the only line terminator.
UNICODE_FLAGS = "(?Ud)"


def trim(text: Text) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def trim_end(text: Text) -> Column:
    return F.rtrim(text, F.lit(WHITE_SPACE))


def empty_to_null(text: Text) -> Column:
    return F.nullif(text, F.lit(""))


def remove_literal(text: Text, substring: str) -> Column:
    """Remove every occurrence of a literal substring."""
    return F.replace(text, F.lit(substring), F.lit(""))


def count_occurrences(text: Text, character: str) -> Column:
    """Count the occurrences of an ASCII character."""
    return F.octet_length(text) - F.octet_length(remove_literal(text, character))


def substring_before_any(text: Text, delimiters: str) -> Column:
    """Return the text before the first delimiter character, or the whole text if none occurs."""
    return reduce(
        lambda prefix, delimiter: F.substring_index(prefix, delimiter, 1),
        delimiters,
        text,
    )


def dynamic_substring_index(text: Text, separator: str, count: Column) -> Column:
    """Return the text before the ``count``-th separator.

    ``F.substring_index`` only accepts a literal count.
    """
    return F.call_function("substring_index", text, F.lit(separator), count)


def all_matches(text: Text, pattern: Column | str, group: int = 1) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)


def first_match(text: Text, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match. Unlike ``regexp_extract``, return null on no match."""
    return F.get(all_matches(text, pattern, group), 0)


def segments_after(text: Text, separator: str) -> Column:
    """Split on the ``separator`` regex and drop the segment before the first match."""
    return F.filter(F.split(text, separator), lambda _, index: index > 0)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    return any_of(text.contains(keyword) for keyword in keywords)


def classify_by_keywords(
    text: Column, rules: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first label in ``rules`` with a keyword in the lowercased text, or ``default``."""

    def classify(lowered: Column) -> Column:
        matches = (
            F.when(contains_any(lowered, keywords), label)
            for label, keywords in rules.items()
        )
        return F.coalesce(*matches, F.lit(default))

    return let(F.lower(text), classify)


def map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in a small mapping, returning null if it is missing."""
    if not mapping:
        return F.lit(None).cast("string")
    return F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair))[
        key
    ]


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in conditions.items()))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]
