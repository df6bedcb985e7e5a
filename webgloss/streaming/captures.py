"""Annotate and count captures incrementally as URL index files arrive.

Each capture is counted once, however late or often it arrives, so deduplicating in a state store
would require unbounded state. Instead, each batch is deduplicated against a Parquet table of
previously seen captures, reading only the crawls and key range that the batch covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from webgloss.builders.abuse import listed_hosts
from webgloss.operators.annotate import annotate
from webgloss.operators.captures import capture_host_key
from webgloss.session import materialise
from webgloss.sources import sinks, storage
from webgloss.sources.catalog import CAPTURE_ID, CAPTURE_KEY, HOST_CRAWL_KEY, HOST_KEY
from webgloss.sources.upserts import UpsertTable
from webgloss.streaming.batches import MicroBatchTable
from webgloss.streaming.running import build_key_range_filter, start
from webgloss.workspace import Workspace, job

ANNOTATED_CAPTURES_SCHEMA = """warc_filename string, warc_record_offset bigint, url_surtkey string,
    crawl string, fetch_time timestamp_ntz, surt_host_name string, hcrank10 double,
    abuse_listed boolean"""

DAILY_TOTAL_COLUMNS = ("captures", "flagged_captures", "flagged_bytes")
DAILY_SCHEMA = "crawl string, fetch_day date, " + ", ".join(
    f"{name} bigint" for name in DAILY_TOTAL_COLUMNS
)


def _deduplicate_captures(captures_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return the distinct captures that are not already in ``seen_df``."""
    # An anti join would be pushed below the distinct, sending all duplicates of a key to one task.
    seen_keys_df = seen_df.select(*CAPTURE_ID, F.lit(True).alias("seen"))
    joined_df = annotate(captures_df.distinct(), seen_keys_df, CAPTURE_ID)
    return joined_df.filter(F.col("seen").isNull()).drop("seen")


def read_annotated(spark: SparkSession, path: str) -> DataFrame:
    """Read the captures that ``start_annotation_stream`` has written so far."""
    paths = [storage.literal(path)] if storage.exists(spark, path) else []
    columns = (*CAPTURE_ID, *CAPTURE_KEY, *HOST_KEY, "hcrank10", "abuse_listed")
    return spark.read.schema(ANNOTATED_CAPTURES_SCHEMA).parquet(*paths).select(*columns)


def _with_abuse_flag(captures_df: DataFrame, listed_hosts_df: DataFrame) -> DataFrame:
    return annotate(captures_df, listed_hosts_df, HOST_KEY).fillna(
        {"abuse_listed": False}
    )


def start_annotation_stream(
    url_index_df: DataFrame,
    host_index_df: DataFrame,
    listed_hosts_df: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that writes each capture once, annotated with its host's rank and abuse flag.

    Replaying a batch is idempotent: rows written before the interruption are dropped as duplicates.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        range_filter = build_key_range_filter(batch_df, "surt_host_name")
        new_df = _deduplicate_captures(
            batch_df, read_annotated(batch_df.sparkSession, path).filter(range_filter)
        )
        ranked_df = annotate(
            new_df, host_index_df.filter(range_filter), HOST_CRAWL_KEY, "hcrank10"
        )
        sinks.append_parquet(
            _with_abuse_flag(ranked_df, listed_hosts_df), path, partition_by=["crawl"]
        )

    captures_df = url_index_df.select(*CAPTURE_ID, *CAPTURE_KEY, capture_host_key())
    return start(captures_df, process_batch, checkpoint, interval)


@job
def stream_annotate_captures(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Annotate captures with host rank and abuse flag as URL index files arrive."""
    workspace = Workspace(spark, data_dir, output)
    path = workspace.path("annotated_captures.parquet")
    start_annotation_stream(
        workspace.stream("url_index", files_per_batch),
        workspace.table("host_index"),
        materialise(listed_hosts(workspace.table("list_lines")), "listed-hosts"),
        path,
        workspace.path("annotated_captures.checkpoint"),
    ).awaitTermination()
    return read_annotated(spark, path)


def _compute_daily_totals(
    captures_df: DataFrame, listed_hosts_df: DataFrame
) -> DataFrame:
    """Compute totals per host and day, aggregating before the join to avoid skew from large hosts."""
    host_totals_df = captures_df.groupBy("crawl", "fetch_day", *HOST_KEY).agg(
        F.count("*").alias("captures"), F.sum("warc_record_length").alias("bytes")
    )
    is_listed = F.col("abuse_listed")
    return _with_abuse_flag(host_totals_df, listed_hosts_df).select(
        "crawl",
        "fetch_day",
        "captures",
        F.when(is_listed, F.col("captures")).otherwise(0).alias("flagged_captures"),
        F.when(is_listed, F.col("bytes")).otherwise(0).alias("flagged_bytes"),
    )


def add_day_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("crawl", "fetch_day").agg(
        *(F.sum(name).alias(name) for name in DAILY_TOTAL_COLUMNS)
    )


def _select_captures_with_date(url_index_df: DataFrame) -> DataFrame:
    fetch_day = F.to_date("fetch_time").alias("fetch_day")
    return url_index_df.select(
        *CAPTURE_ID, capture_host_key(), fetch_day, "warc_record_length", "crawl"
    )


def start_daily_totals_stream(
    url_index_df: DataFrame,
    listed_hosts_df: DataFrame,
    seen_table: MicroBatchTable,
    totals: UpsertTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that adds each capture exactly once to the totals for its fetch date."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_df = seen_table.read(batch_df.schema, before=batch_id)
        if batch_id > 0:
            seen_df = seen_df.filter(build_key_range_filter(batch_df, "surt_host_name"))
        # Both writes are keyed by batch ID, so replays are idempotent.
        new_df = seen_table.append(_deduplicate_captures(batch_df, seen_df), batch_id)
        totals.upsert(_compute_daily_totals(new_df, listed_hosts_df), batch_id)

    return start(
        _select_captures_with_date(url_index_df), process_batch, checkpoint, interval
    )


@job
def stream_flagged_daily(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track daily totals of how much of an ongoing crawl comes from hosts on the abuse feeds."""
    workspace = Workspace(spark, data_dir, output)
    listed_hosts_df = materialise(
        listed_hosts(workspace.table("list_lines")), "listed-hosts"
    )
    totals = UpsertTable(
        spark, workspace.path("flagged_daily"), add_day_totals, snapshot_every=1
    )
    start_daily_totals_stream(
        workspace.stream("url_index", files_per_batch),
        listed_hosts_df,
        MicroBatchTable(spark, workspace.path("flagged_daily.counted")),
        totals,
        workspace.path("flagged_daily.checkpoint"),
    ).awaitTermination()
    return totals.read(DAILY_SCHEMA)
