"""Jobs that pre-join annotations, so that queries need one join instead of several."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from webgloss.builders.abuse import abuse_flags
from webgloss.builders.quality import quality_scores
from webgloss.builders.spam import spam_flags
from webgloss.operators.merge import MergeInput, merge
from webgloss.sources.catalog import HOST_CRAWL_KEY, HOST_KEY, table_path
from webgloss.sources.shards import read_with_merged_schema
from webgloss.workspace import Workspace, job


def publish_merge(
    workspace: Workspace, name: str, merged: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a merged annotation as Parquet, and report its row and column counts."""
    return workspace.publish(
        name,
        merged,
        partition_by=partition_by,
        describe=lambda df: {"columns": len(df.columns)},
    )


def _read_published(workspace: Workspace, name: str) -> DataFrame:
    """Read a published annotation, merging the schemas of its shards."""
    return read_with_merged_schema(
        workspace.spark, table_path(workspace.data_dir, name)
    )


def _merge_degrees_and_scores(workspace: Workspace, how: str) -> DataFrame:
    inputs = [
        _read_published(workspace, "link_degrees"),
        _read_published(workspace, "topic_scores"),
    ]
    return publish_merge(
        workspace, f"degrees_and_scores_{how}", merge(inputs, HOST_CRAWL_KEY, how)
    )


@job
def merge_annotations_inner(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Inner-join link degrees and topic scores, keeping the hosts present in both."""
    return _merge_degrees_and_scores(Workspace(spark, data_dir, output), "inner")


@job
def merge_annotations_right(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Right-join link degrees and topic scores, preserving every scored host and its join keys."""
    return _merge_degrees_and_scores(Workspace(spark, data_dir, output), "right")


@job
def merge_annotations_outer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Full-outer-join in-degrees and three topic scores, prefixing each input's columns."""
    workspace = Workspace(spark, data_dir, output)
    inputs = [
        MergeInput(
            _read_published(workspace, "link_degrees"),
            "ld_",
            exclude=["webgraph_outdegree"],
        ),
        MergeInput(
            _read_published(workspace, "topic_scores"),
            "ts_",
            exclude=["topic_medical", "in_corpus"],
        ),
    ]
    return publish_merge(
        workspace, "degrees_and_scores_outer", merge(inputs, HOST_CRAWL_KEY, "outer")
    )


@job
def merge_mixed_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Left-join per-crawl topic scores and crawl-independent quality scores onto link degrees."""
    workspace = Workspace(spark, data_dir, output)
    inputs = [
        MergeInput(_read_published(workspace, "link_degrees")),
        MergeInput(_read_published(workspace, "topic_scores"), exclude=["in_corpus"]),
        MergeInput(
            quality_scores(workspace.table("scored_pages")),
            keys=HOST_KEY,
            exclude=["domain"],
        ),
    ]
    return publish_merge(
        workspace, "degrees_scores_and_quality", merge(inputs, HOST_CRAWL_KEY, "left")
    )


@job
def merge_three_annotations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Full-outer-join quality scores, abuse flags and spam flags on the host key."""
    workspace = Workspace(spark, data_dir, output)
    lines = workspace.table("list_lines")
    inputs = [
        quality_scores(workspace.table("scored_pages")),
        abuse_flags(lines),
        spam_flags(lines),
    ]
    return publish_merge(
        workspace, "quality_abuse_and_spam", merge(inputs, HOST_KEY, "outer")
    )


@job
def merge_across_crawls(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-join quality scores with all crawls, so they can be published and joined per crawl."""
    workspace = Workspace(spark, data_dir, output)
    crawls = workspace.table("host_index").select("crawl").distinct()
    merged = merge(
        [quality_scores(workspace.table("scored_pages")), crawls], how="cross"
    )
    return publish_merge(
        workspace, "quality_scores_per_crawl", merged, partition_by=["crawl"]
    )
