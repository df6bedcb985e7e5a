"""Exact substring deduplication using sharded Aho-Corasick automata.

The set of repeated passages grows with the corpus, so it cannot fit in one automaton, and sending
every document to every shard does not scale. Instead, each window is routed by its anchor: the
minimum hash of the shorter n-grams within it (a minimizer). Identical windows have the same anchor,
as do most adjacent windows, which are therefore shuffled together as one span.

1. Hash-partition the documents into blocks and count the anchors across all blocks.
2. Stream the documents to the shards span by span. Skip only the spans whose anchor occurs nowhere
   else, since no automaton could match them.
3. In each shard, verify the repeated passages word for word, compile them, and locate every
   occurrence; see :mod:`webgloss.llm.phrase_automata`.
4. Shuffle all occurrences except the first back to their blocks and remove them from the text.

Hashes are used only for routing, so the result is exact. To avoid skew, a hot anchor is never sent
to a single shard: its windows are routed individually, and each window's occurrences are salted
across several shards.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from webgloss.llm.batches import (
    Batches,
    map_partitions,
    prepare_workers,
    regrouped,
    concat_ranges,
    to_spark_schema,
    get_text_bytes,
)
from webgloss.llm.corpus import filter_non_null_ids, select_id_and_text
from webgloss.llm.phrase_automata import OCCURRENCES_SCHEMA, SPANS_SCHEMA, find_repeats
from webgloss.llm.skew import get_shuffle_partitions
from webgloss.llm.words import Words, compute_ngram_hashes

WINDOW_WORDS = 20

# An anchor is hot once it has one window per this many bytes of an average partition, or about 1%
# of the partition's windows. The bounds avoid splitting ordinary duplicates and keep automata small.
_PARTITION_BYTES_PER_WINDOW = 600
_HOT_ANCHOR_WINDOWS = (1024, 16_384)
_BLOCK_BYTES = 4 * 2**20
_MIN_BLOCK_BYTES = 64 * 2**10
_BYTES_PER_ROW = 100
_SHARD_BYTES = 2**19
_ANCHOR_COUNTS_SCHEMA = pa.schema(
    {"anchor": "int64", "block": "int32", "windows": "int32", "is_repeated": "bool"}
)
_RESULT_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def find_repeated_passages(
    docs: DataFrame, *, window: int = WINDOW_WORDS, crowded_windows: int | None = None
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also starts at an earlier position.

    Words are split on ASCII whitespace and compared without normalisation. Positions are ordered by
    ``doc_id``, then by offset in the document. All windows are evaluated against the original input.

    Null, empty and short texts are unchanged. Rows that share a ``doc_id`` are ordered by text, so
    a duplicate row counts as a later occurrence. Rows with a null ``doc_id`` are dropped.

    Args:
        crowded_windows: hot-anchor threshold. An anchor with more windows than this is spread over
            many shards. The default depends on the partition size. It never affects the result.

    Returns:
        ``doc_id``; the remaining ``text``, in which each retained word keeps its trailing
        whitespace; ``n_words`` and ``n_removed``; and the ``removed`` ranges of word indices.
    """
    return _deduplicate_passages(
        filter_non_null_ids(select_id_and_text(docs)), window, crowded_windows
    )


def remove_repeated_passages(
    docs: DataFrame, *, window: int = WINDOW_WORDS
) -> DataFrame:
    """Deduplicate the text as ``find_repeated_passages`` does, preserving the input columns."""
    valid_docs = filter_non_null_ids(docs)
    return (
        _deduplicate_passages(valid_docs, window, None)
        .select(valid_docs.columns)
        .toDF(*docs.columns)
    )


def _deduplicate_passages(
    df: DataFrame, window: int, crowded_windows: int | None
) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")
    prepare_workers(df.sparkSession)
    total_bytes = (
        df.agg(F.sum(F.zeroifnull(F.octet_length("text")) + _BYTES_PER_ROW)).first()[0]
        or 0
    )
    num_partitions = get_shuffle_partitions(df)
    default_threshold = total_bytes // (num_partitions * _PARTITION_BYTES_PER_WINDOW)
    crowded_windows = crowded_windows or int(
        np.clip(default_threshold, *_HOT_ANCHOR_WINDOWS)
    )

    block_id = _assign_block_id(total_bytes, num_partitions)
    # All three passes over the blocks reuse this shuffle.
    blocks = df.withColumn("block", block_id).repartition("block").groupBy("block")
    anchors = _find_repeated_anchors(blocks, window, crowded_windows)
    spans = blocks.cogroup(anchors.groupBy("block")).applyInArrow(
        lambda docs, repeated_anchors: _extract_candidate_spans(
            docs, repeated_anchors, window
        ),
        to_spark_schema(SPANS_SCHEMA),
    )
    repeats = _find_duplicate_occurrences(spans, window).select(
        block_id.alias("block"), "start", "end"
    )
    schema = StructType([*df.schema, *to_spark_schema(_RESULT_SCHEMA)])
    return blocks.cogroup(repeats.groupBy("block")).applyInArrow(
        _remove_repeats_from_block, schema
    )


def _assign_block_id(total_bytes: int, num_partitions: int) -> Column:
    """Hash documents into blocks sized to fit in task memory and fill the partitions evenly."""
    blocks_for_balance = min(4 * num_partitions, total_bytes // _MIN_BLOCK_BYTES)
    num_blocks = max(math.ceil(total_bytes / _BLOCK_BYTES), blocks_for_balance, 1)
    return F.pmod(F.xxhash64("doc_id"), F.lit(num_blocks)).cast("int")


def _find_repeated_anchors(
    blocks: GroupedData, window: int, crowded_windows: int
) -> DataFrame:
    """Return each block's repeated anchors, with the salt count of hot anchors in ``shares``.

    Each block emits one row per distinct anchor and has tens of thousands of them, so even the most
    frequent anchor accounts for a negligible fraction of the shuffled rows.
    """
    anchor_counts = blocks.applyInArrow(
        lambda docs: _count_anchors(docs, window),
        to_spark_schema(_ANCHOR_COUNTS_SCHEMA),
    )
    by_anchor = Window.partitionBy("anchor")
    total_windows = F.sum("windows").over(by_anchor)
    # The square root keeps both the occurrences per salt and the number of salts small.
    num_salts = F.when(
        total_windows > crowded_windows, F.ceil(F.sqrt(total_windows) / 16) + 1
    ).otherwise(0)
    is_repeated = F.col("is_repeated") | (F.count("*").over(by_anchor) > 1)
    flagged = anchor_counts.select(
        "block", "anchor", num_salts.alias("shares"), is_repeated.alias("recurs")
    )
    return flagged.filter("recurs").drop("recurs")


def _find_duplicate_occurrences(spans: DataFrame, window: int) -> DataFrame:
    """Return every occurrence of each passage except the first in the corpus."""

    def search_shards(batches: Batches) -> Batches:
        return (
            find_repeats(shard, window)
            for shard in regrouped(batches, _SHARD_BYTES, "route")
        )

    # Partition ordinary spans by anchor, and hot-anchor spans by phrase and salt.
    partition_key = F.when(F.col("is_shared"), F.xxhash64("phrase", "route")).otherwise(
        F.col("route")
    )
    partitioned = (
        spans.withColumn("route", partition_key)
        .repartition("route")
        .sortWithinPartitions("route")
    )
    occurrences = map_partitions(partitioned, search_shards, OCCURRENCES_SCHEMA)
    # Salted passages span several shards, so their global first occurrence is resolved here.
    is_confirmed_duplicate = F.col("passage").isNull()
    by_passage = Window.partitionBy(
        "passage", F.when(is_confirmed_duplicate, F.col("doc_id"))
    )
    row_number = F.row_number().over(by_passage.orderBy("doc_id", "start"))
    return occurrences.withColumn("place", row_number).filter(
        is_confirmed_duplicate | (F.col("place") > 1)
    )


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows that have the same anchor."""

    anchors: np.ndarray
    firsts: np.ndarray
    windows: np.ndarray
    may_repeat_itself: np.ndarray


def _compute_anchor_runs(words: Words, window: int) -> _AnchorRuns:
    ngram_size = math.ceil(0.4 * window)
    ngrams_per_window = window - ngram_size + 1
    hashes = compute_ngram_hashes(words.hashes(), ngram_size).view(np.int64)
    min_hashes = hashes[: max(len(words) - window + 1, 0)].copy()
    for offset in range(1, ngrams_per_window):
        np.minimum(
            min_hashes, hashes[offset : offset + len(min_hashes)], out=min_hashes
        )

    starts, text_indices = words.windows(window)
    anchors = min_hashes[starts]
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (anchors[1:] != anchors[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    run_starts = np.flatnonzero(is_run_start)
    anchors, starts, run_lengths = (
        anchors[run_starts],
        starts[run_starts],
        np.diff(run_starts, append=len(starts)),
    )

    # Two windows in a run can only be equal if the anchor n-gram occurs in the run at least twice.
    anchor_counts = np.zeros(len(run_starts), np.int64)
    for offset in range(2 * ngrams_per_window - 1):
        is_anchor = hashes.take(starts + offset, mode="clip") == anchors
        anchor_counts += is_anchor & (offset < run_lengths + ngrams_per_window - 1)
    return _AnchorRuns(
        anchors,
        starts,
        run_lengths,
        (anchor_counts > 1) | (run_lengths > ngrams_per_window),
    )


def _sort_block(docs: pa.Table) -> pa.Table:
    """Sort a block so that its word indices do not depend on the input row order."""
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _count_anchors(docs: pa.Table, window: int) -> pa.Table:
    runs = _compute_anchor_runs(Words(get_text_bytes(docs)), window)
    anchors, anchor_indices = np.unique(runs.anchors, return_inverse=True)
    window_counts = np.bincount(anchor_indices, runs.windows).astype(np.int32)
    is_repeated = np.bincount(anchor_indices, 1 + runs.may_repeat_itself) > 1
    block_ids = pa.repeat(docs["block"][0], len(anchors))
    return pa.table(
        [anchors, block_ids, window_counts, is_repeated], schema=_ANCHOR_COUNTS_SCHEMA
    )


def _extract_candidate_spans(
    docs: pa.Table, repeated_anchors: pa.Table, window: int
) -> pa.Table:
    """Return the block's distinct spans with a repeated anchor, each with all its occurrences."""
    if not len(repeated_anchors):
        return SPANS_SCHEMA.empty_table()
    docs, block_id = _sort_block(docs), docs["block"][0].as_py()
    words = Words(get_text_bytes(docs))
    runs = _compute_anchor_runs(words, window)
    anchor_indices = (
        pc.index_in(runs.anchors, repeated_anchors["anchor"]).fill_null(-1).to_numpy()
    )
    anchors, starts, run_lengths, _ = (column[anchor_indices >= 0] for column in runs)
    num_salts = repeated_anchors["shares"].to_numpy()[
        anchor_indices[anchor_indices >= 0]
    ]

    # Split each hot-anchor run into one span per window.
    spans_per_run = np.where(num_salts > 0, run_lengths, 1)
    starts = concat_ranges(starts, spans_per_run)
    anchors, run_lengths, num_salts = (
        np.repeat(values, spans_per_run) for values in (anchors, run_lengths, num_salts)
    )
    is_salted = num_salts > 0
    columns = [
        np.where(is_salted, block_id % np.maximum(num_salts, 1), anchors),
        words.phrases(starts, np.where(is_salted, window, run_lengths + window - 1)),
        is_salted,
        docs["doc_id"].take(np.searchsorted(words.firsts, starts, "right") - 1),
        starts,
    ]
    grouped = pa.table(columns, SPANS_SCHEMA.names).group_by(
        SPANS_SCHEMA.names[:3], use_threads=False
    )
    aggregated = grouped.aggregate([("doc_ids", "list"), ("starts", "list")])
    return aggregated.rename_columns(SPANS_SCHEMA.names).cast(SPANS_SCHEMA)


def _remove_repeats_from_block(docs: pa.Table, repeats: pa.Table) -> pa.Table:
    """Remove every word covered by a range in ``repeats`` from the block's documents."""
    docs = _sort_block(docs).drop_columns("block")
    texts = docs["text"].cast(pa.binary()).to_pylist()
    words = Words([text or b"" for text in texts])
    start_counts, end_counts = (
        np.bincount(repeats[name].to_numpy(), minlength=len(words) + 1)
        for name in ("start", "end")
    )
    is_removed = np.cumsum(start_counts - end_counts) > 0

    results = []
    for i, (start, end) in enumerate(zip(words.firsts[:-1], words.firsts[1:])):
        removed_mask, ranges = is_removed[start:end], []
        if removed_mask.any():
            boundaries = np.flatnonzero(
                np.diff(removed_mask, prepend=False, append=False)
            )
            ranges = list(zip(boundaries[0::2].tolist(), boundaries[1::2].tolist()))
            offsets = words.starts[start:end] - words.text_starts[i]
            texts[i] = _remove_byte_ranges(
                texts[i], np.append(offsets, len(texts[i]))[boundaries]
            )
        results.append((end - start, removed_mask.sum(), ranges))

    deduplicated_texts = (
        pa.array(texts, pa.binary()).view(pa.string()).cast(docs["text"].type)
    )
    docs = docs.set_column(
        docs.schema.get_field_index("text"), "text", deduplicated_texts
    )
    for field, values in zip(_RESULT_SCHEMA, zip(*results)):
        docs = docs.append_column(field, pa.array(values, field.type))
    return docs


def _remove_byte_ranges(text: bytes, offsets: np.ndarray) -> bytes:
    """Remove the byte ranges given as alternating start and end offsets."""
    bounds = [0, *offsets.tolist(), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[0::2], bounds[1::2]))
