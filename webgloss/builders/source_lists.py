"""Build a host annotation from the source lists of non-English wikis.

These lists have no comparable ratings. Each language's page layout is configured in the settings.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.functions.keys import without_www
from webgloss.functions.name_lists import (
    LONG_LIST_THRESHOLD,
    join_few_names,
    join_new_names,
)
from webgloss.functions.text import (
    UNICODE_FLAGS,
    all_matches,
    first_match,
    let,
    map_lookup,
    segments_after,
    trim,
)
from webgloss.functions.wikitext import extract_long_domains
from webgloss.operators.columns import with_host_key
from webgloss.operators.ranking import keep_first
from webgloss.session import materialise_if_needed
from webgloss.sources.settings import BuilderSettings
from webgloss.workspace import Workspace, job

# Supported values of the ``extractor`` setting. Languages with any other value are skipped.
LAYOUTS = ("template", "sections")

# Regexes for parsing entries from wikitext, and default names for unnamed entries.
TEMPLATE_START_PATTERN = r"\{\{Source ODS"
TEMPLATE_NAME_PATTERN = UNICODE_FLAGS + r"\|nom\s*=\s*(.+?)(?:\n|\|)"
TEMPLATE_DOMAIN_PATTERN = r"Utilisations domaine\|([^}]+)"
HEADING_PATTERN = UNICODE_FLAGS + r"(?m)^==\s*(.+?)\s*==\s*$"
UNNAMED_TEMPLATE = "unknown"
UNNAMED_SECTION = "general"

MIN_DOMAIN_LENGTH = 4
SEPARATOR = "; "


def _source_domain_pairs(name: Column, domains: Column) -> Column:
    """Return a ``(source_name, domain)`` struct for each domain that passes basic validation."""
    normalized_domains = F.transform(domains, without_www)
    valid_domains = F.filter(
        normalized_domains,
        lambda x: x.contains(".") & (F.length(x) >= MIN_DOMAIN_LENGTH),
    )

    def build_pairs(source_name: Column) -> Column:
        return F.transform(
            valid_domains,
            lambda domain: F.struct(
                source_name.alias("source_name"), domain.alias("domain")
            ),
        )

    return let(name, build_pairs)


def parse_template_sources(wikitext: Column, domain_pattern: Column) -> Column:
    """Extract the domains from a page's source templates, each paired with its source name."""

    def normalize_domain(domain: Column) -> Column:
        return F.rtrim(trim(F.lower(domain)), F.lit("/"))

    def parse_template(entry: Column) -> Column:
        name = F.coalesce(
            trim(first_match(entry, TEMPLATE_NAME_PATTERN)), F.lit(UNNAMED_TEMPLATE)
        )
        return _source_domain_pairs(
            name, F.transform(all_matches(entry, domain_pattern), normalize_domain)
        )

    return F.flatten(
        F.transform(segments_after(wikitext, TEMPLATE_START_PATTERN), parse_template)
    )


def parse_section_sources(wikitext: Column) -> Column:
    """Extract a page's domains, each paired with the heading of the first section mentioning it."""

    def parse_section(heading: Column, body: Column) -> Column:
        name = F.when(trim(heading) != "", trim(heading)).otherwise(UNNAMED_SECTION)
        return _source_domain_pairs(name, extract_long_domains(body))

    headings = F.array_prepend(all_matches(wikitext, HEADING_PATTERN), "")
    sections = F.zip_with(headings, F.split(wikitext, HEADING_PATTERN), parse_section)
    return _deduplicate_mentions(F.flatten(sections))


def _deduplicate_mentions(mentions: Column) -> Column:
    """Keep the first mention of each domain, preserving the original order.

    Sorting by domain makes duplicates adjacent, which avoids a quadratic comparison on long pages.
    """

    def add_sort_keys(mention: Column, position: Column) -> Column:
        domain = mention["domain"].alias("domain")
        return F.struct(domain, position.alias("position"), mention.alias("mention"))

    def drop_adjacent_duplicates(sorted_mentions: Column) -> Column:
        return F.filter(
            sorted_mentions,
            lambda x, i: ~x["domain"].eqNullSafe(
                F.get(sorted_mentions, i - 1)["domain"]
            ),
        )

    first_mentions = let(
        F.sort_array(F.transform(mentions, add_sort_keys)), drop_adjacent_duplicates
    )
    return F.array_sort(first_mentions, lambda a, b: a["position"] - b["position"])[
        "mention"
    ]


def extract_listed_sources(
    pages_df: DataFrame, settings: BuilderSettings, layout: str
) -> DataFrame:
    """Extract numbered entries from the pages of all languages that use the given layout."""
    languages = [
        language
        for language, extractor in settings.extractors.items()
        if extractor == layout
    ]
    if layout == "template":
        language_pattern = map_lookup(F.col("wiki_lang"), settings.domain_patterns)
        sources = parse_template_sources(
            F.col("wikitext"),
            F.coalesce(language_pattern, F.lit(TEMPLATE_DOMAIN_PATTERN)),
        )
    else:
        sources = parse_section_sources(F.col("wikitext"))
    entries = F.posexplode(sources).alias("position", "entry")
    return (
        pages_df.filter(F.col("wiki_lang").isin(languages))
        .select("wiki_lang", "wiki_page", "page_ord", entries)
        .withColumn("entry_no", F.col("position") + 1)
        .select("wiki_lang", "wiki_page", "page_ord", "entry_no", "entry.*")
    )


def _extract_entries_with_host_key(
    pages_df: DataFrame, settings: BuilderSettings
) -> DataFrame:
    entries_df = reduce(
        DataFrame.union,
        (extract_listed_sources(pages_df, settings, layout) for layout in LAYOUTS),
    )
    return with_host_key(entries_df)


def aggregate_source_lists(pages_df: DataFrame, settings: BuilderSettings) -> DataFrame:
    """Return one row per host and language with its first listing and concatenated source names.

    A name is appended only if it is not a substring of the accumulated text. Repeated names are
    therefore never appended, so only the first occurrence of each name is collected.
    """
    group_cols = ["surt_host_name", "wiki_lang"]
    order_cols = ["page_ord", "entry_no"]
    first_occurrences_df = keep_first(
        _extract_entries_with_host_key(pages_df, settings),
        [*group_cols, "source_name"],
        order_cols,
    )
    hosts_df = first_occurrences_df.groupBy(*group_cols).agg(
        F.min_by(F.struct("domain", "wiki_page"), F.struct(*order_cols)).alias("first"),
        F.sort_array(F.collect_list(F.struct(*order_cols, "source_name")))[
            "source_name"
        ].alias("names"),
    )
    hosts_df = materialise_if_needed(hosts_df, "listed-hosts")
    has_long_list = not hosts_df.filter(F.size("names") > LONG_LIST_THRESHOLD).isEmpty()
    concat_names = join_new_names if has_long_list else join_few_names
    source_names = concat_names("names", SEPARATOR).alias("source_name")
    return hosts_df.select(
        "surt_host_name", "first.domain", "wiki_lang", "first.wiki_page", source_names
    )


def _extract(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    entries_df = extract_listed_sources(
        workspace.table("wiki_pages"), workspace.settings, layout
    )
    return entries_df.drop("wiki_lang", "wiki_page")


@job
def extract_template_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract source names and their domains from the pages that list sources as templates."""
    return _extract(spark, data_dir, "template")


@job
def extract_section_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the domains on free-form pages, each with the section that first mentions it."""
    return _extract(spark, data_dir, "sections")


@job
def count_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct hosts in each language's source lists."""
    workspace = Workspace(spark, data_dir)
    entries_df = _extract_entries_with_host_key(
        workspace.table("wiki_pages"), workspace.settings
    )
    return entries_df.groupBy("wiki_lang").agg(
        F.count_distinct("surt_host_name").alias("hosts")
    )


@job
def build_source_lists_intl(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    copies: Sequence[str] = (),
    language: str | None = None,
) -> DataFrame:
    """Publish a host annotation of the listed sources, optionally filtered to one language.

    Also writes the side tables ``hosts_per_language`` and ``skipped_languages``.
    """
    workspace = Workspace(spark, data_dir, output)
    pages_df = workspace.table("wiki_pages")
    if language:
        pages_df = pages_df.filter(F.col("wiki_lang") == language)
    supported_languages = [
        lang
        for lang, layout in workspace.settings.extractors.items()
        if layout in LAYOUTS
    ]
    skipped_languages_df = (
        pages_df.filter(~F.col("wiki_lang").isin(supported_languages))
        .select("wiki_lang")
        .distinct()
    )

    def describe(published_df: DataFrame) -> dict:
        host_counts_df = published_df.groupBy("wiki_lang").agg(
            F.count("*").alias("hosts")
        )
        return {
            "languages": workspace.side_table("hosts_per_language", host_counts_df),
            "skipped_languages": workspace.side_table(
                "skipped_languages", skipped_languages_df
            ),
        }

    return workspace.publish_annotation(
        "source_lists_intl",
        aggregate_source_lists(pages_df, workspace.settings),
        sort_by=["wiki_lang", "surt_host_name"],
        describe=describe,
        copies=copies,
    )
