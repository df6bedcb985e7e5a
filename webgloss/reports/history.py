"""Change tracking for hosts across crawls."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webgloss.functions.text import map_lookup
from webgloss.operators.columns import collect_distinct_labels
from webgloss.sources.catalog import HOST_CRAWL_KEY, HOST_KEY
from webgloss.workspace import Workspace, job

_EVENT_COLUMNS = ("crawl", "host_change", "last_seen", "rank_change", "indegree_change")


def compute_host_changes(index: DataFrame, degrees: DataFrame) -> DataFrame:
    """Label index rows ``new``, ``kept`` or ``back``, and add a ``gone`` row when a host drops out.

    Rank and in-degree are compared with the crawl in which the host was last seen. A host has one
    row per crawl, so window partitions are small, and each row determines if a ``gone`` row follows.
    """
    next_crawl_map = dict(pairwise(collect_distinct_labels(index, "crawl")))
    indegrees = degrees.groupBy(*HOST_CRAWL_KEY).agg(
        F.max("webgraph_indegree").alias("indegree")
    )
    host_window = Window.partitionBy(*HOST_KEY).orderBy("crawl")
    crawl = F.col("crawl")
    last_seen = F.col("last_seen")

    def compute_delta(name: str) -> Column:
        return F.col(name) - F.lag(name).over(host_window)

    with_deltas = index.join(indegrees, list(HOST_CRAWL_KEY), "left").select(
        *HOST_CRAWL_KEY,
        F.lag(crawl).over(host_window).alias("last_seen"),
        F.lead(crawl).over(host_window).alias("next_seen"),
        compute_delta("hcrank10").alias("rank_change"),
        compute_delta("indegree").alias("indegree_change"),
    )
    change_type = (
        F.when(last_seen.isNull(), "new")
        .when(map_lookup(last_seen, next_crawl_map) == crawl, "kept")
        .otherwise("back")
    )
    next_crawl = map_lookup(crawl, next_crawl_map)
    seen_event = _build_event_struct(
        crawl, change_type, last_seen, F.col("rank_change"), F.col("indegree_change")
    )
    gone_event = _build_event_struct(
        next_crawl, F.lit("gone"), crawl, F.lit(None), F.lit(None)
    )
    is_retained = next_crawl.eqNullSafe(F.col("next_seen"))
    events = F.when(is_retained, F.array(seen_event)).otherwise(
        F.array(seen_event, gone_event)
    )
    return with_deltas.select(*HOST_KEY, F.inline(events))


def _build_event_struct(*values: Column) -> Column:
    return F.struct(*(value.alias(name) for value, name in zip(values, _EVENT_COLUMNS)))


@job
def host_history_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each host appears, reappears or drops out, and its rank and in-degree changes."""
    workspace = Workspace(spark, data_dir)
    return compute_host_changes(
        workspace.table("host_index"), workspace.table("link_degrees")
    )
