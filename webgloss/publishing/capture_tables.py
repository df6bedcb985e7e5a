"""Tables derived from the full URL index, partitioned by crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.builders.external_lists import popularity_ranks
from webgloss.functions.keys import url_key
from webgloss.operators.annotate import annotate
from webgloss.operators.as_of import annotate_as_of
from webgloss.operators.captures import (
    HIGH_SCORE_THRESHOLD,
    capture_host_key,
    deduplicate_captures,
    deduplicate_and_score_captures,
    filter_fetched_pages,
)
from webgloss.operators.columns import with_columns_evaluated_once
from webgloss.session import is_small, materialise
from webgloss.sources.catalog import CAPTURE_KEY, HOST_CRAWL_KEY, REGISTERED_DOMAIN
from webgloss.workspace import Workspace, job


def joined_url_index(
    url_index: DataFrame, ranks: DataFrame, degrees: DataFrame, scores: DataFrame
) -> DataFrame:
    """Annotate every index row with its domain rank, host in-degree and capture science score.

    For a large index, ranks and degrees are first joined onto each crawl's distinct hosts, so the
    index is shuffled at most twice (by host and by capture) regardless of annotation size.
    """

    def add_rank_and_indegree(df: DataFrame) -> DataFrame:
        ranked = annotate(df, ranks, REGISTERED_DOMAIN, "popularity_rank")
        return annotate(ranked, degrees, HOST_CRAWL_KEY, "webgraph_indegree")

    # Build a null-safe join key: a host with a null domain has no rank but still has degrees.
    domain_key = F.coalesce(F.concat(F.lit("."), REGISTERED_DOMAIN), F.lit("")).alias(
        "domain_key"
    )
    df, site_keys = url_index.select("*", capture_host_key(), domain_key), (
        *HOST_CRAWL_KEY,
        "domain_key",
    )
    if is_small(url_index):
        df = add_rank_and_indegree(df)
    else:
        sites = materialise(
            df.select(*site_keys, REGISTERED_DOMAIN).distinct(), "crawled-sites"
        )
        df = annotate(
            df, add_rank_and_indegree(sites).drop(REGISTERED_DOMAIN), site_keys
        )
    df = annotate(df, scores, CAPTURE_KEY, "topic_science")
    return df.select(
        *url_index.columns, "popularity_rank", "webgraph_indegree", "topic_science"
    )


@job
def publish_joined_url_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Annotate the full URL index at domain, host and capture level, and publish the result."""
    workspace = Workspace(spark, data_dir, output)
    joined = joined_url_index(
        workspace.table("url_index"),
        materialise(
            popularity_ranks(workspace.table("list_lines")), "popularity-ranks"
        ),
        workspace.table("link_degrees"),
        workspace.table("capture_scores"),
    )
    return workspace.publish(
        "joined_url_index", joined, partition_by=["crawl", "subset"]
    )


def join_scores_as_of_crawl(captures: DataFrame, pages: DataFrame) -> DataFrame:
    """Join each distinct capture to the latest score for its URL as of its crawl.

    If a URL has multiple scores in one dump, the highest is used.
    """
    page_scores = pages.select(
        "metadata.url", F.col("metadata.dump").alias("score_dump"), "score"
    )
    keyed = with_columns_evaluated_once(
        page_scores.dropna(), url_surtkey=url_key("url")
    ).dropna()
    score_history = keyed.groupBy("url_surtkey", "score_dump").agg(
        F.max("score").alias("score")
    )
    scored = annotate_as_of(
        captures, score_history, on="url_surtkey", at="crawl", since="score_dump"
    )
    return deduplicate_captures(scored, *CAPTURE_KEY, "score_dump", "score")


@job
def date_url_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a capture annotation from scored URLs, treating each score as valid until superseded."""
    workspace = Workspace(spark, data_dir, output)
    scored = join_scores_as_of_crawl(
        filter_fetched_pages(workspace.table("url_index")),
        workspace.table("scored_pages"),
    )
    return workspace.publish(
        "dated_url_scores", scored, partition_by=["crawl"], sort_by=["url_surtkey"]
    )


def aggregate_domain_scores(
    captures: DataFrame, scores: DataFrame, topic: str, above: float
) -> DataFrame:
    """Aggregate distinct capture counts and topic scores per registered domain and crawl."""
    score_col = f"topic_{topic}"
    group_cols = (REGISTERED_DOMAIN, "crawl")
    with_domain = captures.filter(F.col(REGISTERED_DOMAIN).isNotNull())
    scored = deduplicate_and_score_captures(
        with_domain, scores, score_col, REGISTERED_DOMAIN
    )
    return scored.groupBy(*group_cols).agg(
        F.count("*").alias("captures"),
        F.count(score_col).alias("scored_captures"),
        F.count_if(F.col(score_col) > above).alias("high_captures"),
        F.avg(score_col).alias(f"avg_{topic}"),
        F.max(score_col).alias(f"max_{topic}"),
    )


@job
def rollup_capture_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: str = "science",
    above: float = HIGH_SCORE_THRESHOLD,
) -> DataFrame:
    """Roll up a topic's capture scores by registered domain, for joining onto either index."""
    workspace = Workspace(spark, data_dir, output)
    captures = filter_fetched_pages(workspace.table("url_index"))
    scores = workspace.table("capture_scores")
    domain_scores = aggregate_domain_scores(captures, scores, topic, above)
    return workspace.publish(
        f"domain_{topic}_scores", domain_scores, partition_by=["crawl"]
    )
