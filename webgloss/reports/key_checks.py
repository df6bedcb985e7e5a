"""Validation of computed URL keys against the index, since mismatched keys silently fail to join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.builders.url_lists import with_canonical_keys
from webgloss.functions import keys
from webgloss.operators.annotate import annotate
from webgloss.operators.captures import deduplicate_captures
from webgloss.operators.joins import prefilter_for_join
from webgloss.session import materialise
from webgloss.sources.catalog import CAPTURE_ID
from webgloss.workspace import Workspace, job

MATCH_OUTCOMES = ("unkeyed", "matched", "host_differs", "path_differs", "query_differs")


def compared_keys(fetches: DataFrame, url_index: DataFrame) -> DataFrame:
    """Compare the computed and indexed URL keys for each fetch of an indexed capture.

    Returns one row per fetch and ``key_rule``, with both keys and the match ``outcome``.
    """
    filtered_index = prefilter_for_join(url_index, fetches, CAPTURE_ID)
    captures = deduplicate_captures(filtered_index, "crawl", "url_surtkey")
    joined = with_canonical_keys(annotate(fetches, captures, CAPTURE_ID, required=True))
    keys_by_rule = F.create_map(
        F.lit("plain"), keys.url_key("url"), F.lit("archive"), "canonical_url_key"
    )
    exploded = joined.select(
        "fetch_id",
        "crawl",
        "url",
        "url_surtkey",
        F.explode(keys_by_rule).alias("key_rule", "url_key"),
    )

    def prefix_differs(delimiter: str) -> Column:
        return F.substring_index("url_key", delimiter, 1) != F.substring_index(
            "url_surtkey", delimiter, 1
        )

    outcome = (
        F.when(F.col("url_key").isNull(), "unkeyed")
        .when(F.col("url_key") == F.col("url_surtkey"), "matched")
        .when(prefix_differs(")"), "host_differs")
        .when(prefix_differs("?"), "path_differs")
        .otherwise("query_differs")
    )
    return exploded.withColumn("outcome", outcome)


@job
def verify_url_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the fetched URLs that would fail to join using the plain and archive-style keys.

    Those URLs are written, with both keys, to the side table ``unmatched_urls``.
    """
    workspace = Workspace(spark, data_dir, output)
    comparisons = compared_keys(
        workspace.table("fetched_urls"), workspace.table("url_index")
    )
    comparisons = materialise(comparisons, "compared-keys")
    workspace.publish(
        "unmatched_urls", comparisons.filter(F.col("outcome") != "matched")
    )
    outcome_counts = (
        F.count_if(F.col("outcome") == outcome).alias(outcome)
        for outcome in MATCH_OUTCOMES
    )
    return comparisons.groupBy("crawl", "key_rule").agg(
        F.count("*").alias("fetches"), *outcome_counts
    )
