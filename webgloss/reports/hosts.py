"""Jobs that select crawled hosts by annotation. Each job writes its result as CSV.

An annotation can contain duplicate host keys, e.g. from ``kalo.test`` and ``www.kalo.test``.
Such a host appears once per matching annotation row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.builders.abuse import abuse_flags
from webgloss.builders.directory import directory
from webgloss.builders.reliability import compute_host_ratings
from webgloss.builders.site_categories import get_curated_sites
from webgloss.builders.source_lists import aggregate_source_lists
from webgloss.builders.spam import spam_flags
from webgloss.builders.tags import host_tags
from webgloss.builders.topic_tree import TopicTree
from webgloss.builders.universities import universities
from webgloss.functions.text import contains_any, matching_labels
from webgloss.operators.annotate import annotate, annotate_small_table
from webgloss.operators.captures import HIGH_SCORE_THRESHOLD
from webgloss.operators.columns import to_name_list
from webgloss.session import materialise_if_needed
from webgloss.sources.catalog import (
    DEGREE_COLUMNS,
    HOST_CRAWL_KEY,
    HOST_KEY,
    TOPIC_SCORE_COLUMNS,
)
from webgloss.workspace import Workspace, job

DEFAULT_CRAWL = "CRAWL-2021-49"
THREAT_TYPES = ("malware", "phishing")
# "Cooking" in the category paths of five languages.
COOKING_KEYWORDS = ("Cooking", "Kochen", "Cuisine", "Cucina", "料理")


def crawled_hosts(workspace: Workspace, crawl: str | None = None) -> DataFrame:
    """Return the host index, optionally filtered to one crawl."""
    index = workspace.table("host_index")
    return index if crawl is None else index.filter(F.col("crawl") == crawl)


def get_annotated_hosts(
    workspace: Workspace, annotation: DataFrame, crawl: str | None = None
) -> DataFrame:
    """Inner-join a crawl-independent annotation onto the index's host key and crawl columns."""
    hosts = crawled_hosts(workspace, crawl).select(*HOST_CRAWL_KEY)
    return annotate(hosts, annotation, HOST_KEY, required=True)


def _explode_matching_labels(
    output_col: str, conditions: Mapping[str, Column]
) -> Column:
    """Emit one labelled row per matching condition, so all conditions are evaluated in one pass."""
    return F.explode(matching_labels(conditions)).alias(output_col)


@job
def medical_hosts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    crawl: str = DEFAULT_CRAWL,
    above: float = HIGH_SCORE_THRESHOLD,
) -> DataFrame:
    """Select the hosts in one crawl that have a high medical topic score."""
    workspace = Workspace(spark, data_dir, output)
    medical_scores = workspace.table("topic_scores").filter(
        F.col("topic_medical") > above
    )
    hosts = crawled_hosts(workspace, crawl).select(
        *HOST_CRAWL_KEY, "hcrank", "hcrank10"
    )
    crawl_scores = medical_scores.filter(F.col("crawl") == crawl)
    annotated = annotate(
        hosts, crawl_scores, HOST_CRAWL_KEY, TOPIC_SCORE_COLUMNS, required=True
    )
    return workspace.export("medical_hosts", annotated)


@job
def prominent_spam_hosts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    crawl: str = "CRAWL-2024-33",
    rank_above: float = 5,
) -> DataFrame:
    """Find the high-ranking hosts in one crawl that are on the spam list, with their link degrees."""
    workspace = Workspace(spark, data_dir, output)
    high_rank_hosts = crawled_hosts(workspace, crawl).filter(
        F.col("hcrank10") > rank_above
    )
    spam_list = spam_flags(workspace.table("list_lines")).filter("wiki_spam")
    degrees = workspace.table("link_degrees").filter(F.col("crawl") == crawl)
    spam_hosts = annotate(
        high_rank_hosts, spam_list, HOST_KEY, "wiki_spam", required=True
    )
    annotated = annotate_small_table(spam_hosts, degrees, HOST_CRAWL_KEY, required=True)
    columns = (*HOST_CRAWL_KEY, "wiki_spam", "hcrank10", *DEGREE_COLUMNS)
    return workspace.export("prominent_spam_hosts", annotated.select(*columns))


@job
def blocklisted_hosts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    crawl: str = DEFAULT_CRAWL,
) -> DataFrame:
    """Export one crawl's link spam hosts and URL shorteners to separate CSV files."""
    workspace = Workspace(spark, data_dir, output)
    flags = spam_flags(workspace.table("list_lines")).select(
        *HOST_KEY, "wiki_shortener", "wiki_spam"
    )
    conditions = {"spam": F.col("wiki_spam"), "shortener": F.col("wiki_shortener")}
    labelled = get_annotated_hosts(workspace, flags, crawl).select(
        _explode_matching_labels("blocklist", conditions), "*"
    )
    exported = workspace.export(
        "blocklisted_hosts", labelled, split_by="blocklist", expected=conditions
    )
    # A host on both lists is written to both files, but returned only once.
    return exported.filter((F.col("blocklist") == "spam") | ~F.col("wiki_spam")).drop(
        "blocklist"
    )


@job
def abusive_hosts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    crawl: str = DEFAULT_CRAWL,
) -> DataFrame:
    """List one crawl's hosts that are on any malware or phishing feed, split by threat type."""
    workspace = Workspace(spark, data_dir, output)
    threat_structs = (
        F.struct(
            F.lit(threat).alias("threat"),
            F.col(f"abuse_{threat}_urls").alias("on_url_feed"),
            F.col(f"abuse_{threat}_domains").alias("on_domain_list"),
        )
        for threat in THREAT_TYPES
    )
    flags = abuse_flags(workspace.table("list_lines"))
    threats = flags.select(*HOST_KEY, F.inline(F.array(*threat_structs)))
    listed_threats = threats.filter(F.col("on_url_feed") | F.col("on_domain_list"))
    annotated = get_annotated_hosts(workspace, listed_threats, crawl).select(
        "threat", *HOST_CRAWL_KEY, "on_url_feed", "on_domain_list"
    )
    return workspace.export(
        "abusive_hosts", annotated, split_by="threat", expected=THREAT_TYPES
    )


@job
def cooking_hosts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    words: Sequence[str] = COOKING_KEYWORDS,
    path_prefix: str | None = None,
    language: str | None = None,
) -> DataFrame:
    """Find the crawled hosts on one topic, in any language, by searching directory categories.

    If ``words`` is non-empty, the category path must contain one of them (case-sensitive).
    ``path_prefix`` and ``language`` are optional additional filters.
    """
    workspace = Workspace(spark, data_dir, output)
    entries = directory(
        workspace.table("directory_lines"), workspace.settings.languages
    ).drop("url_surtkey")
    if words:
        entries = entries.filter(contains_any(F.col("category"), to_name_list(words)))
    if path_prefix:
        entries = entries.filter(F.col("category").startswith(path_prefix))
    if language:
        entries = entries.filter(F.col("lang") == language)
    annotated = (
        get_annotated_hosts(workspace, entries.distinct()).drop("crawl").distinct()
    )
    return workspace.export("cooking_hosts", annotated)


@job
def preview_directory_hosts(
    spark: SparkSession, data_dir: str, output: str | None = None, limit: int = 100
) -> DataFrame:
    """Preview arbitrary index rows with their directory category, to test the join before a full run."""
    workspace = Workspace(spark, data_dir, output)
    entries = directory(
        workspace.table("directory_lines"), workspace.settings.languages
    ).drop("url_surtkey")
    annotated = annotate(crawled_hosts(workspace), entries, HOST_KEY, required=True)
    return workspace.export("preview_directory_hosts", annotated.limit(limit))


@job
def tagged_hosts(
    spark: SparkSession, data_dir: str, output: str | None = None, tag: str = "news"
) -> DataFrame:
    """List the crawled hosts with any curated tag, with multiple tags, and with the given tag."""
    workspace = Workspace(spark, data_dir, output)
    conditions = {"any": F.lit(True), "several": F.size("categories") > 1}
    conditions[tag if tag not in conditions else f"tag_{tag}"] = F.array_contains(
        "categories", tag
    )
    tagged = get_annotated_hosts(
        workspace, host_tags(workspace.table("source_documents"))
    )
    labelled = tagged.select(_explode_matching_labels("selection", conditions), "*")
    return workspace.export(
        "tagged_hosts", labelled, split_by="selection", expected=conditions
    )


@job
def university_hosts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    crawl: str = DEFAULT_CRAWL,
) -> DataFrame:
    """List the university hosts in one crawl with name and country, sorted by host key."""
    workspace = Workspace(spark, data_dir, output)
    annotation = universities(workspace.table("source_documents"))
    details = annotation.select(*HOST_KEY, "university_name", "country", "in_registry")
    # Materialise first: the sort samples its input, which would otherwise scan the index twice.
    annotated = materialise_if_needed(
        get_annotated_hosts(workspace, details, crawl), "university-hosts"
    )
    return workspace.export("university_hosts", annotated, sort_by=HOST_KEY)


@job
def categorised_hosts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the crawled hosts categorised (e.g. as satire) by the English or international wikis."""
    workspace = Workspace(spark, data_dir, output)
    tree = TopicTree.of(workspace)
    english_sites = get_curated_sites(tree, international=False).withColumn(
        "edition", F.lit("en")
    )
    intl_sites = get_curated_sites(tree, international=True).withColumn(
        "edition", F.lit("intl")
    )
    annotated = get_annotated_hosts(
        workspace,
        intl_sites.unionByName(english_sites, allowMissingColumns=True).drop("domain"),
    )
    reordered = annotated.select("edition", *annotated.drop("edition").columns)
    return workspace.export(
        "categorised_hosts", reordered, split_by="edition", expected=("en", "intl")
    )


@job
def listed_source_hosts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the crawled hosts on other-language source lists, once per crawl and language."""
    workspace = Workspace(spark, data_dir, output)
    listed_sources = aggregate_source_lists(
        workspace.table("wiki_pages"), workspace.settings
    ).drop("wiki_page")
    return workspace.export(
        "listed_source_hosts", get_annotated_hosts(workspace, listed_sources)
    )


@job
def regional_list_hosts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    list_id: str = "regional",
) -> DataFrame:
    """List the crawled hosts on the given source list, with their ratings across all lists."""
    workspace = Workspace(spark, data_dir, output)
    ratings = compute_host_ratings(workspace.table("wiki_pages"))
    filtered_ratings = ratings.filter(F.array_contains("wiki_lists", list_id)).select(
        *HOST_KEY,
        "url",
        "wiki_deprecated",
        "wiki_generally_unreliable",
        "wiki_generally_reliable",
    )
    return workspace.export(
        "regional_list_hosts", get_annotated_hosts(workspace, filtered_ratings)
    )
