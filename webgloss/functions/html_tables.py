"""Extract links and label/value rows from the tables of stored HTML pages.

Spark's XPath functions require well-formed XML, so tags are matched with regular expressions.
Only entity decoding runs in Python, and only on extracted strings that contain entities.
"""

from __future__ import annotations

import html

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from webgloss.functions.text import (
    Text,
    all_matches,
    first_match,
    let,
    map_lookup,
    segments_after,
    trim,
)

# Matches a tag's attributes. A ">" inside a quoted attribute value doesn't end the tag.
_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_ANY_TAG = rf"<[A-Za-z/!?]{_ATTRIBUTES}>"
_NON_CONTENT = r"(?is)<!--.*?(?:-->|\z)|<(script|style)[\s>].*?(?:</\1\s*>|\z)"
_ATTRIBUTE_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_HREF = (
    rf"(?i)^<a(?:[\s/]++|(?!href\s*=)[^\s=>]++(?:\s*+=\s*+{_ATTRIBUTE_VALUE})?+)*+"
    rf"href\s*+=\s*+({_ATTRIBUTE_VALUE})"
)
_TABLE_OR_CELL_TAG = rf"(?i)<(/?t(?:able|d))(?=[\s/>]){_ATTRIBUTES}>"

# Page structure is encoded as one symbol per table or cell tag. Tags of nested tables become "x".
_SYMBOL_BY_TAG = {"table": "T", "/table": "t", "td": "D", "/td": "d"}
_NESTED_TABLE = "(?<=[Dx])(?:T[Ddx]*+t)++"
# Safe as a separator because no character reference decodes to NUL.
_TEXT_NODE_SEPARATOR = "\0"


def _start_tag_pattern(tag_name: str) -> str:
    return rf"(?is)<{tag_name}(?=[\s/>]){_ATTRIBUTES}>"


def _strip_non_content(page: Text) -> Column:
    """Replace each comment, script and stylesheet with an empty tag."""
    return F.regexp_replace(page, _NON_CONTENT, "<!>")


def _extract_closed_cells(markup: Column) -> Column:
    # Truncate at the last </td>, or every unclosed cell would trigger a scan to the end.
    truncated = F.regexp_extract(markup, r"(?is)^.*</td\s*>", 0)
    return all_matches(truncated, _start_tag_pattern("td") + r"(.*?)</td\s*>")


def extract_cell_links(page: Text) -> Column:
    """Return the markup of every link inside a closed ``td`` cell, in document order."""
    link_pattern = _start_tag_pattern("a") + r".*?(?=</a\s*>|<a\s|\z)"
    segments = let(_strip_non_content(page), _extract_closed_cell_segments)
    return F.flatten(
        F.transform(segments, lambda segment: all_matches(segment, link_pattern, 0))
    )


def _extract_closed_cell_segments(content: Column) -> Column:
    """Split the content on table and cell tags, keeping the segments inside a closed cell."""
    tags = all_matches(content, _TABLE_OR_CELL_TAG)
    tag_symbols = F.array_join(
        F.transform(tags, lambda tag: map_lookup(F.lower(tag), _SYMBOL_BY_TAG)), ""
    )

    def truncate_and_split(symbols: Column) -> Column:
        return F.split(F.regexp_extract(symbols, "^.*d", 0), "")

    def build_in_cell_mask(symbols: Column) -> Column:
        original = truncate_and_split(symbols)
        marked = truncate_and_split(_mark_nested_tables(symbols))
        return F.zip_with(
            original, marked, lambda symbol, marker: (symbol == "D") | (marker == "x")
        )

    segments = segments_after(content, _TABLE_OR_CELL_TAG)
    return F.array_compact(
        F.zip_with(let(tag_symbols, build_in_cell_mask), segments, F.when)
    )


def _mark_nested_tables(symbols: Column) -> Column:
    def mark_innermost(acc: Column, _: Column) -> Column:
        tokens = all_matches(acc, f"{_NESTED_TABLE}|.", 0)
        marked = F.transform(
            tokens, lambda token: F.regexp_replace(token, r"(?<=.).|.(?=.)", "x")
        )
        return F.when(acc.rlike(_NESTED_TABLE), F.array_join(marked, "")).otherwise(acc)

    passes = F.array_repeat(F.lit(0), F.regexp_count(symbols, F.lit("DT")))
    return F.aggregate(passes, symbols, mark_innermost)


def link_target(link: Column) -> Column:
    """Return a link's ``href`` without decoding entities, or null if it has none."""
    return F.regexp_replace(first_match(link, _HREF), r"""(?s)^(["'])(.*)\1\z""", "$2")


def extract_link_texts(links: Text) -> Column:
    """Return each link's first text node that is non-blank after decoding, or null if none is."""

    def get_first_non_blank(nodes: Column) -> Column:
        return F.get(
            F.filter(
                F.split(nodes, _TEXT_NODE_SEPARATOR), lambda node: trim(node) != ""
            ),
            0,
        )

    text_nodes = F.transform(
        links, lambda link: F.regexp_replace(link, _ANY_TAG, _TEXT_NODE_SEPARATOR)
    )
    return F.transform(decode_entities(text_nodes), get_first_non_blank)


def extract_two_cell_rows(page: Text) -> Column:
    """Return the cell markup of every closed row that has exactly two ``td`` cells."""
    rows = segments_after(_strip_non_content(page), _start_tag_pattern("tr"))
    cells = F.transform(
        rows,
        lambda row: _extract_closed_cells(first_match(row, r"(?is)^(.*?)</tr\s*>")),
    )
    return F.filter(cells, lambda row: F.array_size(row) == 2)


def without_tags(markup: Column) -> Column:
    return F.regexp_replace(markup, _ANY_TAG, "")


def decode_entities(texts: Column) -> Column:
    """Decode HTML entities such as ``&amp;`` and ``&#233;`` in each element of a string array."""

    @F.arrow_udf("array<string>")
    def decode(batch: pa.Array) -> pa.Array:
        decoded = [
            values and [text and html.unescape(text) for text in values]
            for values in batch.to_pylist()
        ]
        return pa.array(decoded, pa.list_(pa.string()))

    encoded = F.transform(texts, lambda text: F.when(text.contains("&"), text))
    return F.zip_with(
        decode(encoded), texts, lambda decoded, text: F.coalesce(decoded, text)
    )
