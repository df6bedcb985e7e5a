"""Per-shard substring deduplication: verify duplicate passages and locate them with Aho-Corasick."""

from __future__ import annotations

from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from webgloss.llm.batches import concat_ranges
from webgloss.llm.words import compute_windows

# A phrase (a run of words, each followed by a space) and the locations where it occurs. is_shared
# means that other shards hold further occurrences of it.
SPANS_SCHEMA = pa.schema(
    {
        "route": pa.int64(),
        "phrase": pa.binary(),
        "is_shared": pa.bool_(),
        "doc_ids": pa.list_(pa.int64()),
        "starts": pa.list_(pa.int32()),
    }
)
# A range of duplicate words or, if passage is set, this shard's first occurrence of a shared passage.
OCCURRENCES_SCHEMA = pa.schema(
    {"doc_id": "int64", "start": "int32", "end": "int32", "passage": "binary"}
)

_FIRST_LETTERS = 64


def find_repeats(spans: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Find all but the first occurrence of each duplicate passage of at least ``window`` words."""
    encoded = spans["phrase"].dictionary_encode()
    row_phrase_ids = encoded.indices.to_numpy()
    location_phrase_ids = np.repeat(
        row_phrase_ids, spans["starts"].value_lengths().to_numpy()
    )
    phrase_counts = np.bincount(location_phrase_ids)
    is_shared = np.bincount(row_phrase_ids, np.asarray(spans["is_shared"])) > 0

    # Flatten the distinct phrases into a single array of dictionary-encoded word ids.
    phrase_words = pc.split_pattern(pc.binary_slice(encoded.dictionary, 0, -1), " ")
    word_ids = phrase_words.flatten().dictionary_encode().indices.to_numpy()
    phrase_offsets = phrase_words.offsets.to_numpy()
    passage_starts, lengths = _find_duplicate_passages(
        word_ids, phrase_offsets, phrase_counts + is_shared, window
    )
    if not len(passage_starts):
        return pa.RecordBatch.from_pylist([], OCCURRENCES_SCHEMA)
    passage_ids, phrase_ids, match_offsets = _match_passages(
        word_ids, phrase_offsets, passage_starts, lengths
    )

    # Expand each match within a phrase to one occurrence per location of that phrase.
    match_idx = np.repeat(np.arange(len(phrase_ids)), phrase_counts[phrase_ids])
    location_idx = np.argsort(location_phrase_ids)[
        concat_ranges(
            (np.cumsum(phrase_counts) - phrase_counts)[phrase_ids],
            phrase_counts[phrase_ids],
        )
    ]
    passage_ids = passage_ids[match_idx]
    phrase_ids = phrase_ids[match_idx]
    doc_id = spans["doc_ids"].flatten().to_numpy()[location_idx]
    start = (
        spans["starts"].flatten().to_numpy()[location_idx] + match_offsets[match_idx]
    )
    end = start + lengths[passage_ids]

    order = np.lexsort((start, doc_id, passage_ids))
    is_first = np.diff(passage_ids[order], prepend=-1) > 0
    duplicate_idx = order[~is_first]
    shared_idx = order[is_first & is_shared[phrase_ids[order]]]
    ranges = _merge_adjacent_ranges(
        doc_id[duplicate_idx], start[duplicate_idx], end[duplicate_idx]
    )
    duplicate_cols = [*ranges, pa.nulls(len(ranges[0]))]
    shared_cols = [
        doc_id[shared_idx],
        start[shared_idx],
        end[shared_idx],
        encoded.dictionary.take(phrase_ids[shared_idx]),
    ]
    return pa.concat_batches(
        pa.record_batch(cols, schema=OCCURRENCES_SCHEMA)
        for cols in (duplicate_cols, shared_cols)
    )


def _find_duplicate_passages(
    word_ids: np.ndarray,
    phrase_offsets: np.ndarray,
    phrase_counts: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each distinct passage that occurs more than once.

    Windows are compared exactly, word by word. Windows that only ever occur consecutively are
    merged into one passage to keep the automaton small. Every duplicate window belongs to exactly
    one passage.
    """
    window_starts, phrase_ids = compute_windows(phrase_offsets, window)
    windows = sliding_window_view(word_ids, window)[window_starts]
    packed = pa.Array.from_buffers(
        pa.binary(windows[0].nbytes), len(windows), [None, pa.py_buffer(windows)]
    )
    window_ids = packed.dictionary_encode().indices.to_numpy().astype(np.int64)
    window_counts = np.bincount(window_ids, phrase_counts[phrase_ids])[window_ids]

    is_adjacent = phrase_ids[:-1] == phrase_ids[1:]
    _, pair_ids = np.unique(
        window_ids[:-1] * len(window_ids) + window_ids[1:], return_inverse=True
    )
    pair_counts = np.bincount(pair_ids, phrase_counts[phrase_ids[1:]] * is_adjacent)[
        pair_ids
    ]
    is_merged = (
        is_adjacent
        & (pair_counts == window_counts[:-1])
        & (pair_counts == window_counts[1:])
    )
    run_starts = np.flatnonzero(np.append(True, ~is_merged))
    lengths = np.diff(run_starts, append=len(window_ids)) + window - 1

    _, distinct_idx = np.unique(window_ids[run_starts], return_index=True)
    duplicate_idx = distinct_idx[window_counts[run_starts[distinct_idx]] > 1]
    return window_starts[run_starts[duplicate_idx]], lengths[duplicate_idx]


def _match_passages(
    word_ids: np.ndarray,
    phrase_offsets: np.ndarray,
    passage_starts: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage id, phrase id and word offset in the phrase of each Aho-Corasick match."""
    # Encode each word as two characters from disjoint alphabets, so that only whole words can match
    # and the automaton has few states, each with few transitions to search.
    char_codes = np.column_stack(
        [word_ids % _FIRST_LETTERS, word_ids // _FIRST_LETTERS + _FIRST_LETTERS]
    )
    text = (char_codes + 1).astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage_id, (start, length) in enumerate(
        zip(passage_starts.tolist(), lengths.tolist())
    ):
        automaton.add_word(text[2 * start : 2 * (start + length)], passage_id)
    automaton.make_automaton()

    matches = np.fromiter(chain.from_iterable(automaton.iter(text)), int)
    last_char_idx = matches[0::2]
    passage_ids = matches[1::2]
    phrase_ids = np.searchsorted(phrase_offsets, last_char_idx // 2, "right") - 1
    match_offsets = (
        last_char_idx // 2 + 1 - lengths[passage_ids] - phrase_offsets[phrase_ids]
    )
    is_within_phrase = match_offsets >= 0
    return (
        passage_ids[is_within_phrase],
        phrase_ids[is_within_phrase],
        match_offsets[is_within_phrase],
    )


def _merge_adjacent_ranges(
    doc_id: np.ndarray, start: np.ndarray, end: np.ndarray
) -> list[np.ndarray]:
    """Merge each word range with the previous one in its document if they overlap or touch."""
    order = np.lexsort((start, doc_id))
    doc_id = doc_id[order]
    start = start[order]
    end = end[order]
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = (doc_id[1:] != doc_id[:-1]) | (start[1:] > end[:-1])
    return [
        doc_id[is_group_start],
        start[is_group_start],
        np.maximum.reduceat(end, np.flatnonzero(is_group_start)),
    ]
