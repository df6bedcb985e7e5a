"""Streaming jobs that update host annotations incrementally as input files arrive.

Each micro-batch is aggregated to one row per domain and upserted under its batch ID, so replaying
a batch after a restart is idempotent. The stored table is the only aggregation state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from webgloss.builders import abuse, quality
from webgloss.operators.columns import with_host_key
from webgloss.sources.upserts import UpsertTable
from webgloss.streaming.running import start
from webgloss.workspace import Workspace, job


def start_upsert_stream(
    rows: DataFrame,
    table: UpsertTable,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts a stream into ``table`` with exactly-once semantics."""
    return start(rows, table.upsert, checkpoint_dir, interval)


def _upsert_available_rows(rows: DataFrame, table: UpsertTable) -> DataFrame:
    start_upsert_stream(rows, table, f"{table.path}.checkpoint").awaitTermination()
    table.compact(rows.schema)
    return table.read(table.combine(rows).schema)


@job
def stream_quality_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the page-quality annotation from a stream of scored pages.

    Exact sums and counts are also stored per domain, so the means cover all pages processed so far.
    """
    workspace = Workspace(spark, data_dir, output)
    page_totals = quality.compute_page_totals(
        workspace.stream("scored_pages", files_per_batch)
    )
    table = UpsertTable(
        spark, workspace.path("quality_scores"), quality.scores_with_totals
    )
    return _upsert_available_rows(page_totals, table).drop(*quality.TOTAL_COLUMNS)


def _aggregate_flags(rows: DataFrame) -> DataFrame:
    flag_aggs = (F.bool_or(flag).alias(flag) for flag in abuse.FEED_BY_FLAG)
    return rows.groupBy("surt_host_name", "domain").agg(*flag_aggs)


@job
def stream_abuse_flags(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the abuse annotation from feed files. Once set, a flag stays true."""
    workspace = Workspace(spark, data_dir, output)
    flag_columns = (
        (F.col("feed") == feed).alias(flag) for flag, feed in abuse.FEED_BY_FLAG.items()
    )
    listings = abuse.parse_feed_listings(
        workspace.stream("list_lines", files_per_batch)
    ).select("domain", *flag_columns)
    return _upsert_available_rows(
        with_host_key(listings),
        UpsertTable(spark, workspace.path("abuse_flags"), _aggregate_flags),
    )
