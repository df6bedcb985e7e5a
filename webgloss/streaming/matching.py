"""Join a stream of captures with a stream of topic scores, regardless of arrival order.

Late data must never be dropped, so no row can be evicted from state. Spark's built-in stream-stream
join would keep every row of both inputs in its state store indefinitely and could not split a hot
key. Instead, input rows are persisted as Parquet, and each micro-batch finds and appends its new
matches using batch joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from webgloss.operators.annotate import annotate
from webgloss.sources import storage
from webgloss.sources.catalog import CAPTURE_ID, CAPTURE_KEY, TOPIC_SCORE_COLUMNS
from webgloss.streaming.batches import MicroBatchTable
from webgloss.streaming.running import build_key_range_filter, start
from webgloss.workspace import Workspace, job

CAPTURE_COLUMNS = (*CAPTURE_KEY, *CAPTURE_ID)
SCORE_COLUMNS = (*CAPTURE_KEY, *TOPIC_SCORE_COLUMNS)


def _join_captures_with_scores(
    capture_source: DataFrame, score_source: DataFrame
) -> DataFrame:
    """Join the capture rows of ``capture_source`` with the score rows of ``score_source``."""
    captures = capture_source.filter(~F.col("is_score")).select(*CAPTURE_COLUMNS)
    scores = score_source.filter(F.col("is_score")).select(*SCORE_COLUMNS)
    return annotate(captures, scores, CAPTURE_KEY, required=True)


def _filter_to_batch_key_range(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    return stored_df.filter(build_key_range_filter(batch_df, "url_surtkey"))


def arrivals(url_index: DataFrame, scores: DataFrame) -> DataFrame:
    """Union the capture and score streams so that one batch ID identifies an offset in both."""
    captures = url_index.select(*CAPTURE_COLUMNS, F.lit(False).alias("is_score"))
    keyed_scores = scores.dropna(subset=CAPTURE_KEY).withColumn("is_score", F.lit(True))
    return captures.unionByName(keyed_scores, allowMissingColumns=True)


def start_matching_stream(
    input_stream: DataFrame,
    matches_table: MicroBatchTable,
    state_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends all capture-score matches to ``matches_table``.

    Either side of a match may arrive first. ``state_dir`` holds the checkpoint and all input rows
    received so far.
    """
    state_table = MicroBatchTable(
        matches_table.spark, storage.join(state_dir, "arrivals")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = state_table.append(batch_df, batch_id)
        matches = _join_captures_with_scores(new_df, new_df)
        if batch_id > 0:
            history_df = state_table.read(new_df.schema, before=batch_id)
            late_capture_matches = _join_captures_with_scores(
                new_df,
                _filter_to_batch_key_range(
                    history_df, new_df.filter(~F.col("is_score"))
                ),
            )
            late_score_matches = _join_captures_with_scores(
                _filter_to_batch_key_range(
                    history_df, new_df.filter(F.col("is_score"))
                ),
                new_df,
            )
            matches = matches.union(late_capture_matches).union(late_score_matches)
        matches_table.append(matches, batch_id)

    return start(
        input_stream, process_batch, storage.join(state_dir, "checkpoint"), interval
    )


@job
def stream_match_capture_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join streaming captures with streaming topic scores, regardless of arrival order."""
    workspace = Workspace(spark, data_dir, output)
    input_stream = arrivals(
        workspace.stream("url_index", files_per_batch),
        workspace.stream("capture_scores", files_per_batch),
    )
    matches_table = MicroBatchTable(spark, workspace.path("scored_captures.parquet"))
    start_matching_stream(
        input_stream, matches_table, workspace.path("scored_captures.state")
    ).awaitTermination()
    return matches_table.read(
        _join_captures_with_scores(input_stream, input_stream).schema
    )
