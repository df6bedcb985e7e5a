"""Operators for the URL index, whose rows are captures and may contain duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webgloss.functions.keys import host_key_from_url_key
from webgloss.operators.annotate import annotate
from webgloss.sources.catalog import CAPTURE_ID, CAPTURE_KEY

# A topic score above this means that the page or host is about the topic.
HIGH_SCORE_THRESHOLD = 0.5


def filter_fetched_pages(url_index: DataFrame) -> DataFrame:
    """Return the captures of fetched pages, excluding errors, redirects and robots.txt files."""
    return url_index.filter(F.col("subset") == "warc")


def capture_host_key() -> Column:
    return host_key_from_url_key("url_surtkey").alias("surt_host_name")


def deduplicate_captures(captures: DataFrame, *columns: Column | str) -> DataFrame:
    """Return distinct captures, selecting only their archive location and the given columns."""
    return captures.select(*CAPTURE_ID, *columns).distinct()


def with_max_score(
    captures: DataFrame, scores: DataFrame, topic: str, *, required: bool = False
) -> DataFrame:
    """Add each capture's maximum score for a topic. Duplicate score rows do not cause fan-out."""
    valid_scores = scores.filter(F.col(topic).isNotNull())
    max_scores = valid_scores.groupBy(*CAPTURE_KEY).agg(F.max(topic).alias(topic))
    return annotate(captures, max_scores, CAPTURE_KEY, required=required)


def deduplicate_and_score_captures(
    captures: DataFrame, scores: DataFrame, topic: str, *columns: Column | str
) -> DataFrame:
    """Return distinct captures with their key, the given columns and their maximum topic score.

    Duplicates share a join key, so the join's shuffle co-locates them and deduplication needs no
    additional shuffle.
    """
    selected = captures.select(*CAPTURE_ID, *CAPTURE_KEY, *columns)
    return with_max_score(selected, scores, topic).distinct()
