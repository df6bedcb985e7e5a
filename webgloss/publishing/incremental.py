"""Incrementally updated tables that track new crawl and annotation releases.

Both jobs are idempotent and meant to be run repeatedly with the same ``output``. Rerunning a job,
or restarting it after an interruption, produces the same table.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.operators.annotate import annotate
from webgloss.operators.columns import to_name_list, collect_distinct_labels
from webgloss.session import run_concurrently
from webgloss.sources import storage
from webgloss.sources.catalog import (
    DEGREE_COLUMNS,
    HOST_CRAWL_KEY,
    HOST_KEY,
    TOPIC_SCORE_COLUMNS,
)
from webgloss.sources.shards import read_partitions
from webgloss.sources.upserts import UpsertTable
from webgloss.workspace import Workspace, job

log = logging.getLogger(__name__)


def annotated_hosts(
    index: DataFrame, degrees: DataFrame, scores: DataFrame, prepare: bool = True
) -> DataFrame:
    """Left-join link degrees and topic scores onto the host index."""
    with_degrees = annotate(
        index, degrees, HOST_CRAWL_KEY, DEGREE_COLUMNS, prepare=prepare
    )
    return annotate(
        with_degrees, scores, HOST_CRAWL_KEY, TOPIC_SCORE_COLUMNS, prepare=prepare
    )


def append_crawls(
    index: DataFrame, degrees: DataFrame, scores: DataFrame, path: str
) -> DataFrame:
    """Annotate and append the crawls missing from ``path``, and return the stored table.

    Each crawl runs as a separate Spark job that reads and commits only its own partition. Committed
    partitions are never rewritten, and an interruption loses only the crawls in progress.
    """
    spark = index.sparkSession
    inputs = (index, degrees, scores)
    committed_dirs = set(storage.list_committed_dirs(spark, path))

    def write_partition(crawl: str, folder: str) -> None:
        log.info("annotating %s", crawl)
        storage.quarantine_incomplete_output(spark, path, folder)
        annotated = annotated_hosts(
            *(table.filter(F.col("crawl") == crawl) for table in inputs)
        )
        annotated.drop("crawl").write.parquet(storage.join(path, folder))

    partition_dirs = {
        crawl: storage.format_partition_dir("crawl", crawl)
        for crawl in collect_distinct_labels(index, "crawl")
    }
    missing_dirs = {
        crawl: folder
        for crawl, folder in partition_dirs.items()
        if folder not in committed_dirs
    }
    run_concurrently(
        spark,
        [
            partial(write_partition, crawl, folder)
            for crawl, folder in missing_dirs.items()
        ],
    )

    schema = annotated_hosts(*inputs, prepare=False).schema
    return read_partitions(
        spark, path, storage.list_committed_dirs(spark, path), schema
    )


@job
def update_annotated_hosts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the annotated host index, processing only new crawls."""
    workspace = Workspace(spark, data_dir, output)
    inputs = map(workspace.table, ("host_index", "link_degrees", "topic_scores"))
    return append_crawls(*inputs, workspace.path("annotated_hosts.parquet"))


def _get_latest_per_host(rows: DataFrame) -> DataFrame:
    """Return each host's latest record, breaking ties by highest in-degree, then out-degree."""
    latest = F.max(F.struct("crawl", "webgraph_indegree", "webgraph_outdegree")).alias(
        "latest"
    )
    per_host = rows.groupBy(*HOST_KEY).agg(
        latest, F.min("first_crawl").alias("first_crawl")
    )
    latest_cols = (f"latest.{name}" for name in ("crawl", *DEGREE_COLUMNS))
    return per_host.select(*HOST_KEY, *latest_cols, "first_crawl")


def upsert_releases(
    degrees: DataFrame, releases: Sequence[str], path: str
) -> DataFrame:
    """Upsert the link degrees of the given crawls one at a time, and return the stored table.

    The table holds each host's latest degrees and first crawl, regardless of release order. Each
    upsert writes only its own rows, and the table is compacted once at the end.
    """
    updates = degrees.dropna(subset=HOST_KEY).select(
        *HOST_CRAWL_KEY, *DEGREE_COLUMNS, F.col("crawl").alias("first_crawl")
    )
    table = UpsertTable(degrees.sparkSession, path, _get_latest_per_host)
    for crawl in releases:
        table.upsert(updates.filter(F.col("crawl") == crawl))
    table.compact(updates.schema)
    return table.read(updates.schema)


@job
def update_latest_degrees(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    releases: Sequence[str] = (),
) -> DataFrame:
    """Upsert the given link degree releases (default: all) into a crawl-independent annotation."""
    workspace = Workspace(spark, data_dir, output)
    degrees = workspace.table("link_degrees")
    crawls = to_name_list(releases) or collect_distinct_labels(degrees, "crawl")
    return upsert_releases(degrees, crawls, workspace.path("latest_degrees"))
