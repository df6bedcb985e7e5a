"""Consolidate all host annotations into a single table with one row per host key."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.builders.abuse import abuse_flags
from webgloss.builders.directory import extract_host_listings
from webgloss.builders.quality import quality_scores_by_host
from webgloss.builders.reliability import compute_host_ratings
from webgloss.builders.site_categories import get_curated_sites
from webgloss.builders.spam import spam_flags
from webgloss.builders.tags import host_tags
from webgloss.builders.topic_tree import TopicTree
from webgloss.builders.universities import universities
from webgloss.functions.text import matching_labels
from webgloss.operators.flags import get_flag_columns
from webgloss.workspace import Workspace, job

HOST_KEY = "surt_host_name"


def _explode_true_flags(annotation: DataFrame, *extra_cols: Column) -> DataFrame:
    """Explode each row into one row per true flag, or one row with a null ``flag`` if none is."""
    true_flags = matching_labels(
        {name: F.col(name) for name in get_flag_columns(annotation)}
    )
    return annotation.select(
        HOST_KEY, F.explode_outer(true_flags).alias("flag"), *extra_cols
    )


def _load_host_attributes(workspace: Workspace) -> list[DataFrame]:
    """Load each annotation's host attributes. Column names determine how they are aggregated."""
    lines = workspace.table("list_lines")
    documents = workspace.table("source_documents")
    quality = quality_scores_by_host(workspace.table("scored_pages")).drop("domain")
    sort_keys = F.col("world_rank").isNull(), "world_rank", "domain"
    university = F.struct(*sort_keys, "university_name", "country").alias("university")
    return [
        quality.select(
            HOST_KEY, F.struct(*quality.drop(HOST_KEY).columns).alias("quality")
        ),
        _explode_true_flags(abuse_flags(lines)),
        _explode_true_flags(spam_flags(lines)),
        _explode_true_flags(universities(documents).drop("is_university"), university),
        _explode_true_flags(compute_host_ratings(workspace.table("wiki_pages"))),
        host_tags(documents).select(HOST_KEY, F.explode("categories").alias("tag")),
        extract_host_listings(workspace.table("directory_lines")),
        get_curated_sites(TopicTree.of(workspace), international=False).select(
            HOST_KEY
        ),
    ]


def consolidated_hosts(workspace: Workspace) -> DataFrame:
    """Return one row per host key with page quality, flags, tags, categories and top university.

    Uses a union and a single aggregation instead of chained outer joins, so duplicate keys cannot
    cause join fan-out and each host collects only the distinct values needed for its output row.
    """

    def collect_sorted_set(name: str) -> Column:
        return F.sort_array(F.collect_set(name))

    attributes = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        _load_host_attributes(workspace),
    )
    hosts = (
        attributes.filter(F.col(HOST_KEY) != "")
        .groupBy(HOST_KEY)
        .agg(
            F.max("quality").alias("quality"),
            collect_sorted_set("flag").alias("flags"),
            collect_sorted_set("tag").alias("tags"),
            collect_sorted_set("category").alias("directory_categories"),
            F.min("university").alias("university"),
        )
    )
    university_cols = (
        f"university.{name}" for name in ("university_name", "country", "world_rank")
    )
    return hosts.select(
        HOST_KEY, "quality.*", "flags", "tags", "directory_categories", *university_cols
    )


@job
def consolidate_host_annotations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the built annotations as one row per host key, so index joins never fan out."""
    workspace = Workspace(spark, data_dir, output)
    return workspace.publish_annotation(
        "host_annotations", consolidated_hosts(workspace)
    )
