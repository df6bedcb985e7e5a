"""Extract rated sources from the tables and bullet lists of an encyclopedia's English source lists.

Each page is parsed into an array of entries within a single row. This lets entries be numbered
without a shuffle, and summaries and domains are only computed for the jobs that select them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.functions.text import (
    UNICODE_FLAGS,
    all_matches,
    classify_by_keywords,
    first_match,
    let,
    map_lookup,
    segments_after,
    trim,
)
from webgloss.functions.wikitext import (
    extract_long_domains,
    plain_text,
    extract_short_domains,
)
from webgloss.operators.ranking import keep_first
from webgloss.workspace import Workspace, job

# Lists whose table rows have a formal rating code.
RATED_LISTS = ("rsp", "rsp_x", "rsp_further")

# Rating codes mapped to statuses, ordered from best to worst.
STATUS_BY_CODE = {
    "gr": "generally_reliable",
    "nc": "no_consensus",
    "gu": "generally_unreliable",
    "d": "deprecated",
    "b": "blacklisted",
}
UNKNOWN = "unknown"

# Keywords for classifying entries without a rating code. The first matching status is used.
TABLE_KEYWORDS = {
    "generally_unreliable": ("unreliable", "not reliable"),
    "deprecated": ("deprecated",),
    "blacklisted": ("blacklist",),
    "no_consensus": ("situational", "no consensus"),
    "generally_reliable": ("reliable", "usable"),
}
BULLET_KEYWORDS = {
    "generally_unreliable": ("unreliable",),
    "deprecated": ("deprecated",),
    "generally_reliable": ("reliable",),
    "no_consensus": ("situational",),
}

# Regular expressions for locating entries in wikitext.
TABLE_PATTERN = r"(?s)(\{\|.*?\|\})|\{\|.*"  # Skip the rest after an unclosed table: no later one can close
ROW_START_PATTERN = r"\n\|-"
CELL_START_PATTERN = UNICODE_FLAGS + r"\n\s*\|(?!\|)"
INLINE_CELL_START_PATTERN = r"\|\|"
ROW_CLASS_PATTERN = r'class="([^"]*)"'
ROW_ID_PATTERN = r'id="([^"]+)"'
STATUS_TEMPLATE_PATTERN = UNICODE_FLAGS + r"(?i)\{\{(?:WP:)?RSPSTATUS\|(\w+)"
SORT_ATTRIBUTE_PATTERN = UNICODE_FLAGS + r'data-sort-value="[^"]*"\s*\|'
BULLET_PATTERN = UNICODE_FLAGS + r"(?m)^\*+\s*(.+)"

MIN_SOURCE = 2
MAX_BULLET_SOURCE = 200
MAX_SUMMARY = 500
ENTRY_COLUMNS = ("page_ord", "entry_no", "source", "status", "summary", "domains")

Keywords = Mapping[str, Sequence[str]]


class RatingRules(NamedTuple):
    """Keyword rules for rating entries, with an optional custom regex for extracting domains."""

    table_keywords: Keywords = TABLE_KEYWORDS
    bullet_keywords: Keywords = BULLET_KEYWORDS
    domain_pattern: str | None = None

    def domains(self, markup: str) -> Column:
        if self.domain_pattern is None:
            return extract_short_domains(markup)
        return F.array_distinct(all_matches(markup, self.domain_pattern))


def _entry_struct(
    source: Column, status: Column, remarks: Column, markup: Column
) -> Column:
    return F.struct(
        source.alias("source"),
        status.alias("status"),
        remarks.alias("remarks"),
        markup.alias("markup"),
    )


def _is_valid_source_name(text: Column) -> Column:
    return F.length(text) >= MIN_SOURCE


def _get_remarks_cell(cells: Column) -> Column:
    return F.when(F.size(cells) >= 3, F.try_element_at(cells, F.lit(-1))).otherwise("")


def parse_coded_entries(wikitext: Column) -> Column:
    """Parse table rows that are rated by a CSS class or a status template."""
    status_by_class = {f"s-{code}": status for code, status in STATUS_BY_CODE.items()}

    def parse_row(row: Column) -> Column:
        classes = F.split(first_match(row, ROW_CLASS_PATTERN), UNICODE_FLAGS + r"\s+")
        class_statuses = F.array_compact(
            F.transform(classes, lambda x: map_lookup(x, status_by_class))
        )
        template_status = map_lookup(
            F.lower(first_match(row, STATUS_TEMPLATE_PATTERN)), STATUS_BY_CODE
        )
        status = F.coalesce(F.get(class_statuses, 0), template_status)
        row_id = F.translate(first_match(row, ROW_ID_PATTERN), "_", " ")

        def parse_cells(cells: Column) -> Column:
            first_cell = plain_text(
                F.regexp_replace(F.get(cells, 0), SORT_ATTRIBUTE_PATTERN, "")
            )
            source = let(
                first_cell,
                lambda name: F.when(_is_valid_source_name(name), name).otherwise(
                    row_id
                ),
            )
            return _entry_struct(source, status, _get_remarks_cell(cells), row)

        return let(segments_after(row, CELL_START_PATTERN), parse_cells)

    entries = F.transform(F.split(wikitext, ROW_START_PATTERN), parse_row)
    return F.filter(
        entries,
        lambda entry: entry["status"].isNotNull()
        & _is_valid_source_name(entry["source"]),
    )


def parse_table_entries(
    wikitext: Column, keywords: Keywords = TABLE_KEYWORDS
) -> Column:
    """Parse plain table rows with at least two cells, and rate them by keywords."""

    def parse_row(row: Column) -> Column:
        raw_cells = F.when(
            row.contains("||"), F.split(row, INLINE_CELL_START_PATTERN)
        ).otherwise(F.split(row, CELL_START_PATTERN))

        def parse_cells(cells: Column) -> Column:
            source = F.trim(
                F.regexp_replace(plain_text(F.get(cells, 0)), r"^\|*+!*+", "")
            )
            status = classify_by_keywords(F.array_join(cells, " "), keywords, UNKNOWN)
            return F.when(
                F.size(cells) >= 2,
                _entry_struct(source, status, _get_remarks_cell(cells), row),
            )

        return let(F.array_remove(F.transform(raw_cells, trim), ""), parse_cells)

    tables = all_matches(wikitext, TABLE_PATTERN)
    rows = F.flatten(
        F.transform(tables, lambda table: segments_after(table, ROW_START_PATTERN))
    )
    entries = F.transform(rows, parse_row)
    return F.filter(
        entries,
        lambda entry: _is_valid_source_name(entry["source"])
        & ~entry["source"].startswith("!"),
    )


def parse_bullet_entries(
    wikitext: Column, keywords: Keywords = BULLET_KEYWORDS
) -> Column:
    """Parse bullets and rate them by keywords.

    The source name is the text before the first en dash or em dash.
    """

    def parse_bullet(text: Column) -> Column:
        before_dash = F.regexp_extract(text, "^[^–—]*", 0)
        source = F.substring(plain_text(before_dash), 1, MAX_BULLET_SOURCE)
        return _entry_struct(
            source, classify_by_keywords(text, keywords, UNKNOWN), text, text
        )

    entries = F.transform(all_matches(wikitext, BULLET_PATTERN), parse_bullet)
    return F.filter(entries, lambda entry: _is_valid_source_name(entry["source"]))


def _is_rated_list() -> Column:
    return F.coalesce(F.col("list_id").isin(*RATED_LISTS), F.lit(False))


def filter_english_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(F.col("wiki_lang") == "en")


def _explode_entries(
    pages: DataFrame, entries: Column, rules: RatingRules = RatingRules()
) -> DataFrame:
    exploded_df = filter_english_pages(pages).select(
        "page_ord",
        "list_id",
        "wiki_page",
        F.posexplode(entries).alias("position", "entry"),
    )
    return exploded_df.select(
        "page_ord",
        (F.col("position") + 1).alias("entry_no"),
        "list_id",
        "wiki_page",
        "entry.source",
        "entry.status",
        F.substring(plain_text("entry.remarks"), 1, MAX_SUMMARY).alias("summary"),
        F.sort_array(rules.domains("entry.markup")).alias("domains"),
    )


def extract_entries(pages: DataFrame, rules: RatingRules = RatingRules()) -> DataFrame:
    """Extract the entries of every English page.

    Rated lists use rows with rating codes. Other pages use table rows, falling back to bullets.
    """
    text = F.col("wikitext")
    bullets = parse_bullet_entries(text, rules.bullet_keywords)
    table_rows = parse_table_entries(text, rules.table_keywords)
    keyword_entries = let(
        table_rows, lambda rows: F.when(F.size(rows) > 0, rows).otherwise(bullets)
    )
    entries = F.when(_is_rated_list(), parse_coded_entries(text)).otherwise(
        keyword_entries
    )
    return _explode_entries(pages, entries, rules)


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Keep the first entry per source (case-insensitive) and list, with a ``mentions`` count."""
    dedup_keys = [F.lower("source"), "list_id"]
    return keep_first(
        entries, dedup_keys, ["page_ord", "entry_no"], mentions=F.count("*")
    )


@job
def strip_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every wiki page to plain text, preserving link labels."""
    pages = Workspace(spark, data_dir).table("wiki_pages")
    return pages.select("page_ord", plain_text("wikitext").alias("plain_text"))


@job
def extract_domain_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract domain-like strings from every wiki page using the short and long patterns."""
    mentions = F.create_map(
        F.lit("short"),
        extract_short_domains("wikitext"),
        F.lit("long"),
        extract_long_domains("wikitext"),
    )
    pages = Workspace(spark, data_dir).table("wiki_pages")
    mentions_by_kind = pages.select(
        "page_ord", F.explode(mentions).alias("mention_kind", "mention")
    )
    return mentions_by_kind.withColumn("mention", F.explode("mention"))


@job
def extract_rated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract source, rating, summary and domains from the tables with formal rating codes."""
    pages = Workspace(spark, data_dir).table("wiki_pages").filter(_is_rated_list())
    return _explode_entries(pages, parse_coded_entries(F.col("wikitext"))).select(
        *ENTRY_COLUMNS
    )


@job
def extract_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract sources from plain wiki tables, and rate them by keywords."""
    pages = Workspace(spark, data_dir).table("wiki_pages").filter(~_is_rated_list())
    return _explode_entries(pages, parse_table_entries(F.col("wikitext"))).select(
        *ENTRY_COLUMNS
    )


@job
def extract_bullets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract sources from bulleted lists, and rate them by keywords."""
    pages = Workspace(spark, data_dir).table("wiki_pages").filter(~_is_rated_list())
    return _explode_entries(pages, parse_bullet_entries(F.col("wikitext"))).select(
        *ENTRY_COLUMNS
    )


@job
def collect_reliability_entries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the entries of all English source lists, keeping the first per source and list."""
    workspace = Workspace(spark, data_dir, output)
    return workspace.publish(
        "reliability_entries",
        deduplicate_entries(extract_entries(workspace.table("wiki_pages"))),
        counts={"entries_with_repeats": F.coalesce(F.sum("mentions"), F.lit(0))},
        omit=["mentions"],
    )
