"""Expand the regular expressions in a link blocklist into the domains they match."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from webgloss.functions.text import (
    Text,
    all_matches,
    let,
    count_occurrences,
    remove_literal,
)

_LITERAL = r"[\p{L}\p{N}_-]|\\[-.]"
_FLAT_GROUP = rf"\((?:\?:)?+(?:{_LITERAL}|\|)*+\)"
_FINITE_PATTERN = rf"^(?:(?:{_LITERAL}|{_FLAT_GROUP})\??+)*+\z"

# Placeholder for a variable part of the pattern in the output of ``outline``.
WILDCARD_MARKER = "~"
_NESTED_PATTERN = rf"^(?:(?:{_LITERAL}|[){WILDCARD_MARKER}])\??+|\((?:\?:)?+|\|)*+\z"

_CHAR_CLASS = r"\[(?:\\.|[^\]\\])*+\]|\\[dDwWS]|\."
_QUANTIFIER = r"(?:[*+?]|\{[0-9]{1,2}(?:,[0-9]*)?\})[?+]?+"
_MAX_QUANTIFIER_DEPTH = 3
_LABEL_CHARACTERS = string.ascii_lowercase + string.digits + "-_"


def strip_word_boundaries(pattern: Text) -> Column:
    return remove_literal(pattern, r"\b")


def is_finite(pattern: Column) -> Column:
    """Check that the pattern has only literals and non-nested alternations, optional or not."""
    return pattern.rlike(_FINITE_PATTERN)


def normalize_optional_groups(pattern: Column) -> Column:
    """Rewrite each optional literal or group as a group with an empty alternative."""
    normalized = F.replace(
        F.replace(pattern, F.lit("(?:"), F.lit("(")), F.lit(")?"), F.lit("|)")
    )
    return F.regexp_replace(remove_literal(normalized, "\\"), r"(.)\?", "($1|)")


def estimate_log_expansion_count(pattern: Text) -> Column:
    """Return an upper bound on the natural log of the number of strings a pattern expands to.

    Expects the output of ``normalize_optional_groups``.
    """
    num_groups = F.greatest(count_occurrences(pattern, ")"), F.lit(1))
    return num_groups * F.log1p(count_occurrences(pattern, "|") / num_groups)


def expand_groups(pattern: Text, limit: int | None = None) -> Column:
    """Expand innermost groups until none remain or there are at least ``limit`` strings."""

    def expand_once(acc: Column, _: Column) -> Column:
        expanded = F.array_distinct(F.flatten(F.transform(acc, _expand_first_group)))
        return (
            F.when(F.size(acc) < limit, expanded).otherwise(acc) if limit else expanded
        )

    return F.aggregate(
        F.array_repeat(F.lit(0), count_occurrences(pattern, ")")),
        F.array(pattern),
        expand_once,
    )


def _expand_first_group(text: Column) -> Column:
    head = F.substring_index(text, ")", 1)
    alternatives = F.substring_index(head, "(", -1)
    prefix = F.left(head, F.length(head) - F.length(alternatives) - 1)
    suffix = F.substr(text, F.length(head) + 2)
    return F.transform(
        F.split(alternatives, r"\|"), lambda alt: F.concat(prefix, alt, suffix)
    )


def extract_host_pattern(pattern: Text) -> Column:
    """Extract the host part of a pattern and close any open groups; null if it is invalid."""
    without_path = F.regexp_replace(
        pattern, r"(?<![:/\\])\\?/(?!\\?/|[^\[]*\]|[^(]*\)).*", ""
    )

    def close_groups(text: Column) -> Column:
        return F.concat(
            text,
            F.repeat(
                F.lit(")"), count_occurrences(text, "(") - count_occurrences(text, ")")
            ),
        )

    compile_method = F.lit("java.util.regex.Pattern"), F.lit("compile")
    return F.try_reflect(*compile_method, let(without_path, close_groups))


def matches_host(pattern: Text, domain: Text) -> Column:
    """Check whether a valid pattern matches the domain, either on its own or in a URL."""
    case_insensitive = F.concat(F.lit("(?iU)"), pattern)
    url = F.concat(F.lit("http://"), domain, F.lit("/"))
    return F.regexp_like(domain, case_insensitive) | F.regexp_like(
        url, case_insensitive
    )


def to_minimal_pattern(pattern: Text, max_combinations: int) -> Column:
    """Rewrite a host pattern as literals and groups, repeating each token its minimum count.

    Each character class expands to all the valid hostname characters it matches. If that would
    exceed ``max_combinations``, only the first match of each class is used.
    """

    def get_class_chars(token: Column) -> Column:
        chars = F.filter(
            F.lit(list(_LABEL_CHARACTERS)), lambda char: matches_class(char, token)
        )
        return F.when(_is_char_class(token), chars)

    def matches_class(char: Column, token: Column) -> Column:
        return F.regexp_like(char, F.concat(F.lit("(?i)"), token))

    def expand_classes(tokens: Column) -> Column:
        sizes = F.transform(
            tokens,
            lambda token: F.coalesce(F.array_size(get_class_chars(token)), F.lit(1)),
        )
        combinations = F.aggregate(
            sizes, F.lit(1.0), lambda product, size: product * size
        )
        max_chars = F.when(
            combinations <= max_combinations, len(_LABEL_CHARACTERS)
        ).otherwise(1)
        return let(
            max_chars,
            lambda limit: _map_and_concat(tokens, lambda token: to_group(token, limit)),
        )

    def to_group(token: Column, limit: Column) -> Column:
        alternatives = F.array_join(F.slice(get_class_chars(token), 1, limit), "|")
        group = F.concat(F.lit("("), alternatives, F.lit(")"))
        return F.coalesce(group, token)

    return _wrap_in_group(
        let(_tokenize_pattern(_expand_min_repetitions(pattern, "")), expand_classes)
    )


def outline(pattern: Text) -> Column:
    """Rewrite a host pattern as literals and groups, with ``WILDCARD_MARKER`` for variable text."""
    tokens = _tokenize_pattern(_expand_min_repetitions(pattern, WILDCARD_MARKER))
    return _wrap_in_group(
        _map_and_concat(
            tokens,
            lambda token: F.when(_is_char_class(token), WILDCARD_MARKER).otherwise(
                token
            ),
        )
    )


def _expand_min_repetitions(pattern: Text, marker: str) -> Column:
    """Repeat each quantified token its minimum count, appending ``marker`` if more may follow."""
    text = F.regexp_replace(
        pattern, r"\\b|\(\?<?[=!][^()]*\)|^\^|\$\z|^(?:https?\??:)?//", ""
    )
    # An unquantified dot was most likely intended as a literal dot.
    text = F.regexp_replace(text, r"(?<!\\)\.(?![*+?{]|[^\[]*\])", r"\\.")

    def expand_quantifier(token: Column) -> Column:
        quantifier = F.regexp_extract(token, rf"(?<=[^\\(])(?:{_QUANTIFIER})\z", 0)
        atom = F.left(token, F.length(token) - F.length(quantifier))
        min_count = F.when(quantifier.startswith("+"), 1).otherwise(
            F.zeroifnull(F.regexp_extract(quantifier, "[0-9]+", 0).try_cast("int"))
        )
        suffix = F.when(quantifier.rlike("^[*+]|,"), marker).otherwise("")
        return (
            F.when(quantifier == "", atom)
            .when(quantifier.startswith("?"), F.concat(atom, F.lit("?")))
            .otherwise(F.concat(F.repeat(atom, min_count), suffix))
        )

    # Each pass expands a quantified group as one token, exposing its nested quantifiers to the next.
    group_regex = r"\([^()]*+\)"
    for _ in range(_MAX_QUANTIFIER_DEPTH):
        group_regex = rf"\((?:[^()]|{group_regex})*+\)"
    token_regex = rf"(?:{group_regex}(?=[*+{{])|{_CHAR_CLASS}|\\.|[^(])(?:{_QUANTIFIER})?+|\((?:\?:)?+"

    def expand_once(acc: Column, _: Column) -> Column:
        return _map_and_concat(all_matches(acc, token_regex, 0), expand_quantifier)

    return F.aggregate(
        F.array_repeat(F.lit(0), _MAX_QUANTIFIER_DEPTH + 1), text, expand_once
    )


def _tokenize_pattern(text: Column) -> Column:
    return all_matches(text, rf"{_CHAR_CLASS}|\\.|.", 0)


def _is_char_class(token: Column) -> Column:
    return token.rlike(rf"^(?:{_CHAR_CLASS})\z")


def _map_and_concat(tokens: Column, func: Callable[[Column], Column]) -> Column:
    return F.array_join(F.transform(tokens, func), "")


def _wrap_in_group(pattern: Column) -> Column:
    return let(
        pattern,
        lambda x: F.when(x.rlike(_NESTED_PATTERN), F.concat(F.lit("("), x, F.lit(")"))),
    )
