"""Host reputation reports that combine several annotations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.builders.abuse import FEED_BY_FLAG, parse_feed_listings
from webgloss.functions.text import (
    any_of,
    dynamic_substring_index,
    matching_labels,
    count_occurrences,
)
from webgloss.operators.annotate import annotate
from webgloss.operators.columns import with_host_key
from webgloss.operators.ranking import keep_first, keep_last
from webgloss.reports.audits import flagged_hosts
from webgloss.sources.catalog import HOST_CRAWL_KEY, HOST_KEY
from webgloss.workspace import Workspace, job

# Verdicts, in sorted order, mapped to their flags. A verdict applies if any of its flags is set.
POSITIVE_VERDICT_RULES = {
    "reliable": ("wiki_generally_reliable",),
    "university": ("in_registry", "in_ranking"),
}
NEGATIVE_VERDICT_RULES = {
    "abuse": tuple(FEED_BY_FLAG),
    "spam": ("wiki_spam",),
    "unreliable": ("wiki_generally_unreliable", "wiki_deprecated", "wiki_blacklisted"),
}


def _evaluate_verdicts(rules: Mapping[str, Sequence[str]]) -> Column:
    return matching_labels(
        {verdict: any_of(map(F.col, flags)) for verdict, flags in rules.items()}
    )


def conflicts(index: DataFrame, flags: DataFrame) -> DataFrame:
    """Return the latest crawl's row for each host with both positive and negative verdicts."""
    verdicts = flags.select(
        *HOST_KEY,
        _evaluate_verdicts(POSITIVE_VERDICT_RULES).alias("vouched_by"),
        _evaluate_verdicts(NEGATIVE_VERDICT_RULES).alias("warned_by"),
    )
    conflicting = verdicts.filter(
        (F.size("vouched_by") > 0) & (F.size("warned_by") > 0)
    )
    matches = annotate(
        index.select(*HOST_CRAWL_KEY, "hcrank10"), conflicting, HOST_KEY, required=True
    )
    return keep_last(matches, HOST_KEY, ["crawl"])


@job
def reputation_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the crawled hosts that have both positive and negative reputation annotations."""
    workspace = Workspace(spark, data_dir)
    return conflicts(workspace.table("host_index"), flagged_hosts(workspace))


def find_nearest_listed_ancestor(
    index: DataFrame, listed_hosts: DataFrame
) -> DataFrame:
    """Match each index row to the longest ``listed_key`` that is its host or a parent domain.

    ``listed_hosts`` must have one row per host key. The search stops at the registered domain, so
    a listed public suffix matches nothing. Each row is exploded into its few ancestors so that the
    match is an equi-join.
    """
    comma_count = count_occurrences("surt_host_name", ",")
    subdomain_depth = comma_count - count_occurrences("url_host_registered_domain", ".")
    levels = F.sequence(F.lit(0), F.greatest(subdomain_depth, F.lit(0)))
    ancestor = dynamic_substring_index(
        "surt_host_name", ",", comma_count + 1 - F.col("levels_up")
    )
    candidates = index.select(
        *HOST_CRAWL_KEY, F.explode(levels).alias("levels_up")
    ).select(*HOST_CRAWL_KEY, ancestor.alias("listed_key"), "levels_up")
    matches = annotate(
        candidates, listed_hosts, "listed_key", annotation_on=HOST_KEY, required=True
    )
    return keep_first(matches, HOST_CRAWL_KEY, ["levels_up"])


@job
def inherit_abuse_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate abuse listings to subdomains using each crawled host's nearest listed ancestor."""
    workspace = Workspace(spark, data_dir)
    listings_by_host = with_host_key(
        parse_feed_listings(workspace.table("list_lines"))
    ).groupBy(*HOST_KEY)
    listed_hosts = listings_by_host.agg(
        F.sort_array(F.collect_set("feed")).alias("feeds")
    )
    return find_nearest_listed_ancestor(workspace.table("host_index"), listed_hosts)
