"""Data quality checks for annotations: join key integrity, coverage and flag overlap."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.builders.abuse import abuse_flags
from webgloss.builders.directory import extract_host_listings
from webgloss.builders.quality import quality_scores
from webgloss.builders.reliability import compute_host_ratings
from webgloss.builders.spam import spam_flags
from webgloss.builders.tags import host_tags
from webgloss.builders.universities import universities
from webgloss.functions.text import all_of, any_of
from webgloss.operators.annotate import annotate
from webgloss.operators.captures import (
    capture_host_key,
    deduplicate_captures,
    filter_fetched_pages,
)
from webgloss.operators.columns import column
from webgloss.operators.flags import get_flag_columns, merge_flags_by_host
from webgloss.operators.joins import prefilter_for_join
from webgloss.session import materialise_if_needed
from webgloss.sources.catalog import CAPTURE_KEY, HOST_CRAWL_KEY, HOST_KEY
from webgloss.workspace import Workspace, job

# Maps each published annotation to its target index and join keys.
PUBLISHED_ANNOTATIONS = {
    "link_degrees": ("host_index", HOST_CRAWL_KEY),
    "topic_scores": ("host_index", HOST_CRAWL_KEY),
    "capture_scores": ("url_index", CAPTURE_KEY),
}


def audit_join_keys(
    annotation: DataFrame, index: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the annotation's null, duplicate, conflicting and unmatched join keys per crawl.

    ``added_rows`` is how many rows a left join would add to the index. Both tables are aggregated
    to one row per key first, so duplicate keys cannot cause fan-out in the audit's own join.
    """
    annotation_rows = F.col("rows")
    index_rows = F.col("index_rows")

    def has_conflicting_values(col: Column) -> Column:
        is_partly_null = F.count(col).between(1, F.count("*") - 1)
        return is_partly_null | ~F.min(col).eqNullSafe(F.max(col))

    has_conflict = any_of(
        has_conflicting_values(column(name))
        for name in annotation.columns
        if name not in keys
    )
    key_stats = annotation.groupBy(*keys).agg(
        F.count("*").alias("rows"), has_conflict.alias("conflicts")
    )
    index_counts = index.groupBy(*keys).agg(F.count("*").alias("index_rows"))
    has_key = all_of(F.col(key).isNotNull() for key in keys)
    return (
        key_stats.join(index_counts, list(keys), "left")
        .groupBy("crawl")
        .agg(
            F.sum(annotation_rows).alias("row_count"),
            F.sum(F.when(has_key, 0).otherwise(annotation_rows)).alias("null_key_rows"),
            F.count_if(has_key).alias("distinct_keys"),
            F.count_if(has_key & (annotation_rows > 1)).alias("repeated_keys"),
            F.count_if(has_key & F.col("conflicts")).alias("conflicting_keys"),
            F.count_if(has_key & index_rows.isNull()).alias("orphan_keys"),
            F.sum((annotation_rows - 1) * F.zeroifnull(index_rows)).alias("added_rows"),
        )
    )


@job
def audit_annotation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the join keys of each published annotation against its target index."""
    workspace = Workspace(spark, data_dir)
    audits = (
        audit_join_keys(
            workspace.table(name), workspace.table(index_name), keys
        ).select(F.lit(name).alias("annotation"), "*")
        for name, (index_name, keys) in PUBLISHED_ANNOTATIONS.items()
    )
    return reduce(DataFrame.union, audits)


def compute_coverage(
    host_index: DataFrame, captures: DataFrame, annotations: Mapping[str, DataFrame]
) -> DataFrame:
    """Count covered and total hosts and distinct captures, per crawl and host annotation.

    Captures are pre-aggregated per host, and all annotations share a single join.
    """
    coverage_flags = merge_flags_by_host(
        table.select(*HOST_KEY, F.lit(True).alias(name))
        for name, table in annotations.items()
    )
    hosts = host_index.select(
        *HOST_CRAWL_KEY, F.lit(1).alias("hosts"), F.lit(0).alias("captures")
    )
    captures_by_host = deduplicate_captures(
        captures, capture_host_key(), "crawl"
    ).groupBy(*HOST_CRAWL_KEY)
    counts = hosts.union(captures_by_host.agg(F.lit(0), F.count("*")))

    def build_coverage_struct(name: str) -> Column:
        covered_counts = (
            F.sum(F.when(column(name), F.col(metric)).otherwise(0)).alias(
                f"covered_{metric}"
            )
            for metric in ("hosts", "captures")
        )
        return F.struct(F.lit(name).alias("annotation"), *covered_counts)

    per_crawl = (
        annotate(counts, coverage_flags, HOST_KEY)
        .groupBy("crawl")
        .agg(
            F.sum("hosts").alias("hosts"),
            F.sum("captures").alias("captures"),
            F.array(*map(build_coverage_struct, annotations)).alias("covered"),
        )
        .filter(F.col("hosts") > 0)
    )
    return per_crawl.select("*", F.inline("covered")).select(
        "crawl",
        "annotation",
        "hosts",
        "covered_hosts",
        (F.col("covered_hosts") / F.col("hosts")).alias("host_share"),
        "captures",
        "covered_captures",
    )


@job
def annotation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each host annotation's coverage of hosts and fetched pages per crawl."""
    workspace = Workspace(spark, data_dir)
    lines = workspace.table("list_lines")
    documents = workspace.table("source_documents")
    annotations = {
        "directory": extract_host_listings(workspace.table("directory_lines")),
        "quality_scores": quality_scores(workspace.table("scored_pages")),
        "host_tags": host_tags(documents),
        "abuse_flags": abuse_flags(lines),
        "universities": universities(documents),
        "spam_flags": spam_flags(lines),
    }
    return compute_coverage(
        workspace.table("host_index"),
        filter_fetched_pages(workspace.table("url_index")),
        annotations,
    )


def flagged_hosts(workspace: Workspace) -> DataFrame:
    """Return one row per host with all its abuse, spam, university and reliability flags."""
    lines = workspace.table("list_lines")
    return merge_flags_by_host(
        [
            abuse_flags(lines),
            spam_flags(lines),
            universities(workspace.table("source_documents")).drop("is_university"),
            compute_host_ratings(workspace.table("wiki_pages")),
        ]
    )


def _get_valid_flagged_hosts(workspace: Workspace) -> DataFrame:
    """Return flagged hosts, excluding the empty host key used for rated sources with no domain."""
    return flagged_hosts(workspace).filter(F.col("surt_host_name") != "")


def compute_flag_overlaps(flags: DataFrame) -> DataFrame:
    """Count the rows with both flags set, and with either set, for every pair of flag columns.

    Rows are pre-aggregated by flag combination, so the intermediate table's size is bounded by the
    number of flags alone. Each combination is then exploded over the fixed list of pairs.
    """
    flag_names = sorted(get_flag_columns(flags))
    combination_counts = flags.groupBy(
        F.array(*map(column, flag_names)).alias("held")
    ).count()
    # Add a zero-count row so that every pair is reported even when the input is empty.
    zero_row = flags.sparkSession.range(1).select(
        F.lit([False] * len(flag_names)), F.lit(0)
    )
    pairs = [
        list(pair) for pair in combinations_with_replacement(range(len(flag_names)), 2)
    ]
    index_a = F.col("pair")[0]
    index_b = F.col("pair")[1]
    has_flag_a = F.get("held", index_a)
    has_flag_b = F.get("held", index_b)
    flag_a = F.get(F.lit(flag_names), index_a)
    flag_b = F.get(F.lit(flag_names), index_b)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        combination_counts.union(zero_row)
        .withColumn("pair", F.explode(F.lit(pairs)))
        .groupBy(flag_a.alias("flag_a"), flag_b.alias("flag_b"))
        .agg(
            count_rows_where(has_flag_a & has_flag_b).alias("hosts_both"),
            count_rows_where(has_flag_a | has_flag_b).alias("hosts_either"),
        )
    )


@job
def flag_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hosts shared by each pair of flags. A flag paired with itself gives its coverage."""
    return compute_flag_overlaps(_get_valid_flagged_hosts(Workspace(spark, data_dir)))


@job
def flag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hosts with each flag set, and how many of them appear in any crawl."""
    workspace = Workspace(spark, data_dir)
    flags = materialise_if_needed(_get_valid_flagged_hosts(workspace), "flagged-hosts")
    index = prefilter_for_join(workspace.table("host_index"), flags, HOST_KEY)
    crawled_hosts = index.select(*HOST_KEY, F.lit(1).alias("crawled")).distinct()
    flag_counts = (
        F.struct(
            F.lit(name).alias("flag"),
            F.count_if(name).alias("hosts"),
            F.count_if(F.col(name) & F.col("crawled").isNotNull()).alias(
                "crawled_hosts"
            ),
        )
        for name in get_flag_columns(flags)
    )
    totals = flags.join(crawled_hosts, list(HOST_KEY), "left").agg(
        F.array(*flag_counts).alias("counts")
    )
    return totals.select(F.inline("counts"))
