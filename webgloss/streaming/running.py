"""Shared streaming helpers for starting queries and filtering tables to a batch's key ranges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from webgloss.functions.text import any_of

# If a batch spans more crawls than this, its key ranges are not selective enough to prune files.
_MAX_KEY_RANGES = 100


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` with each micro-batch and its batch ID.

    ``interval`` is the trigger interval for polling new files, such as ``"5 minutes"``. If omitted,
    the query processes all available data and then stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**trigger).start()


def build_key_range_filter(batch_df: DataFrame, key_column: str) -> Column:
    """Build a predicate matching the batch's crawls and the range of ``key_column`` in each.

    Index files are sorted by key, so a batch spans a narrow range. The predicate lets a scan of a
    large stored table skip all files outside that range.
    """
    key_ranges = (
        batch_df.groupBy("crawl")
        .agg(F.min(key_column), F.max(key_column))
        .take(_MAX_KEY_RANGES + 1)
    )
    if len(key_ranges) > _MAX_KEY_RANGES:
        return F.lit(True)
    return any_of(
        (F.col("crawl") == crawl) & F.col(key_column).between(min_key, max_key)
        for crawl, min_key, max_key in key_ranges
    )
