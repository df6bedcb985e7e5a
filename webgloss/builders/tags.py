"""Build URL and host annotations from curated topic tags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.functions import keys
from webgloss.functions.json_bodies import parse_body
from webgloss.operators.columns import with_columns_evaluated_once, with_host_key
from webgloss.workspace import Workspace, job

# The map keys are the tags, such as "/curator/cooking".
TAG_DUMP_SCHEMA = "map<string, struct<urls: array<string>>>"


def extract_tagged_urls(documents_df: DataFrame) -> DataFrame:
    """Explode tag dumps into one ``(category, url)`` row per tag and URL, skipping malformed dumps."""
    dumps_df = documents_df.filter(F.col("doc_kind") == "tag_dump")
    tags_df = dumps_df.select(
        F.explode(parse_body("body", TAG_DUMP_SCHEMA)).alias("tag", "entry")
    )
    return tags_df.select(
        F.substring_index("tag", "/", -1).alias("category"),
        F.explode("entry.urls").alias("url"),
    )


def _is_wildcard(url: Column) -> Column:
    return url.contains("*")


def _count_skipped(documents_df: DataFrame) -> dict[str, int]:
    """Count the malformed dumps and skipped wildcard URLs for the report."""
    dumps_df = with_columns_evaluated_once(
        documents_df.filter("doc_kind = 'tag_dump'"),
        tags=parse_body("body", TAG_DUMP_SCHEMA),
    )
    wildcard_urls = F.filter(
        F.flatten(F.array_compact(F.map_values("tags")["urls"])), _is_wildcard
    )
    metrics_df = dumps_df.agg(
        F.count_if(F.col("tags").isNull()).alias("unreadable_bodies"),
        F.zeroifnull(F.sum(F.array_size(wildcard_urls))).alias("wildcard_urls_skipped"),
    )
    return metrics_df.first().asDict()


def _filter_valid_urls(tagged_urls_df: DataFrame) -> DataFrame:
    """Keep the rows with a valid, non-wildcard URL and add its ``domain``."""
    literal_urls_df = tagged_urls_df.filter(
        ~_is_wildcard(F.col("url")) & F.col("url").contains("://")
    )
    parsed_df = with_columns_evaluated_once(
        literal_urls_df,
        authority=keys.authority("url"),
        domain=keys.without_www(F.lower("authority")),
    )
    return parsed_df.filter(
        keys.has_host_key("authority") & F.col("domain").contains(".")
    )


def _aggregate_tags(df: DataFrame, *group_cols: str) -> DataFrame:
    tag_list = F.sort_array(F.collect_set("category")).alias("categories")
    return with_host_key(df.groupBy(*group_cols).agg(tag_list))


def url_tags(documents_df: DataFrame) -> DataFrame:
    """Return the sorted tags for each raw URL, excluding wildcard URLs."""
    return _aggregate_tags(
        _filter_valid_urls(extract_tagged_urls(documents_df)), "domain", "url"
    ).select(
        "surt_host_name",
        keys.url_key("url").alias("surt_url_key"),
        "domain",
        "url",
        "categories",
    )


def host_tags(documents_df: DataFrame) -> DataFrame:
    """Return the sorted tags for each domain, aggregated across its URLs."""
    return _aggregate_tags(
        _filter_valid_urls(extract_tagged_urls(documents_df)), "domain"
    )


def host_tags_from_urls(url_annotation_df: DataFrame) -> DataFrame:
    """Compute the same result as ``host_tags`` from an existing URL annotation."""
    domain_tags_df = url_annotation_df.select(
        "domain", F.explode("categories").alias("category")
    )
    return _aggregate_tags(domain_tags_df, "domain")


@job
def build_url_tags(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    copies: Sequence[str] = (),
) -> DataFrame:
    """Publish a URL annotation with the curated topic tags of each URL."""
    workspace = Workspace(spark, data_dir, output)
    documents_df = workspace.table("source_documents")
    return workspace.publish_annotation(
        "url_tags",
        url_tags(documents_df),
        url_key="surt_url_key",
        copies=copies,
        describe_input=lambda: _count_skipped(documents_df),
    )


@job
def build_host_tags(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    copies: Sequence[str] = (),
    with_urls: bool = True,
) -> DataFrame:
    """Publish a host annotation with each domain's tags and, optionally, the URL annotation."""
    workspace = Workspace(spark, data_dir, output)
    documents_df = workspace.table("source_documents")
    if with_urls:
        annotation_df = host_tags_from_urls(
            build_url_tags(spark, data_dir, workspace.output, copies)
        )
    else:
        annotation_df = host_tags(documents_df)
    return workspace.publish_annotation(
        "host_tags",
        annotation_df,
        copies=copies,
        describe_input=lambda: _count_skipped(documents_df),
    )
