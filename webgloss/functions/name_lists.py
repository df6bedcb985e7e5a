"""Concatenate an entity's names into one string, skipping redundant names."""

from __future__ import annotations

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_LIST_THRESHOLD = 200


def join_few_names(names: str, separator: str) -> Column:
    """Concatenate the names in order, skipping any that is already a substring of the result."""

    def append_if_new(acc: Column, name: Column) -> Column:
        return F.when(acc.contains(name), acc).otherwise(
            F.concat_ws(separator, acc, name)
        )

    return F.aggregate(names, F.get(names, 0), append_if_new)


def join_new_names(names: str, separator: str) -> Column:
    """Like ``join_few_names``, but use a UDF for lists longer than ``LONG_LIST_THRESHOLD``.

    Searching the accumulated string for every name would take quadratic time, and the data can be
    heavily skewed towards one list. Instead, an Aho-Corasick automaton built from the list's names
    scans the string incrementally and records every name it matches.
    """

    def join_names(first: str, *rest: str) -> str:
        rest = [name for name in rest if name]
        if not rest:
            return first
        automaton = ahocorasick.Automaton()
        for name in rest:
            automaton.add_word(name, name)
        automaton.make_automaton()

        # A match can span the separator, so each scan overlaps the end of the accumulated string.
        overlap = max(map(len, rest))
        parts, tail = [first], first
        seen = {name for _, name in automaton.iter(tail)}
        for name in rest:
            if name not in seen:
                parts.append(name)
                tail = tail[-overlap:] + separator + name
                seen.update(match for _, match in automaton.iter(tail))
        return separator.join(parts)

    @F.arrow_udf("string")
    def join_names_udf(name_lists: pa.Array) -> pa.Array:
        return pa.array(
            [row and join_names(*row) for row in name_lists.to_pylist()], pa.string()
        )

    long_list = F.when(F.size(names) > LONG_LIST_THRESHOLD, F.col(names))
    return F.coalesce(join_names_udf(long_list), join_few_names(names, separator))
