"""Tests for sequence packing: pieces against the tokenizer, and plans against exhaustive search."""

import bisect
import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import load_texts
from tests.support import assert_rows_equal
from webgloss.llm import packing, queries
from webgloss.llm.token_ids import TokenEncoder
from webgloss.llm.vocabularies import WordCache, resolve_vocabulary_path
from webgloss.sources import storage


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer.from_buffer(
        storage.read_bytes(spark, resolve_vocabulary_path("word_bpe_49k.json"))
    )


def tokenize_and_chunk(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_ids), piece_ids.tobytes()


def validate_and_count_sequences(packed_rows, capacity):
    """Assert that every sequence is contiguous and within capacity, and return the count."""
    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda r: r.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert all(end <= capacity for end in end_offsets.values()) and set(
        end_offsets
    ) == set(range(len(end_offsets)))
    return len(end_offsets)


def test_sample_data_packs_into_near_minimal_sequence_count(spark, tiny, tokenizer):
    packed_rows = queries.packed_pieces(spark, tiny).collect()
    pieces = tokenize_and_chunk(tokenizer, load_texts(tiny).items(), 2048)
    assert_rows_equal(
        [row[:5] for row in packed_rows], [(*p[:4], zlib.crc32(p[4])) for p in pieces]
    )
    assert (
        validate_and_count_sequences(packed_rows, 2048)
        <= math.ceil(sum(row.length for row in packed_rows) / 2048) + 1
    )


def test_edge_case_rows_are_packed_into_assigned_sequences(cluttered, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 7),
        (4, "a " * 8),
        (4, "a " * 8),
        (None, "b c"),
    ]
    rows += [(5, "long text " * 20_000), *((n, "one two") for n in range(10, 200))]
    path = resolve_vocabulary_path("word_bpe_49k.json")
    pieces = packing.tokenize_and_split(cluttered(rows), path, capacity=8)
    conflicting_df = pieces.selectExpr("*", "1 AS rank", "2 AS salt", "3 AS offset")
    packed_df = packing.pack_pieces(conflicting_df, capacity=8)
    actual = packed_df.collect()
    assert_rows_equal(
        [row[:5] for row in actual], tokenize_and_chunk(tokenizer, rows, 8)
    )
    sequences = dict(
        packing.build_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert validate_and_count_sequences(actual, 8) == len(sequences)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )


def test_handles_empty_input_and_rejects_oversized_piece(documents, frame):
    assert queries.packing_plan(documents([])).collect() == []
    with pytest.raises(ValueError, match="length from 1 to 8"):
        packing.pack_pieces(
            frame([(1, 0, 9)], "doc_id bigint, piece int, length bigint"), capacity=8
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    # Synthetic texts that exercise every kind of word boundary.
    fragments = [
        *"aZ9 .,!~'\t\n\x0b\x1c\xa0́ΣİÉ😀中",
        "'s",
        "...",
        "The",
        " ~ ",
        "<|endoftext|>",
    ]
    rng = random.Random(6)
    tokenizer_json = storage.read_bytes(spark, resolve_vocabulary_path(name))
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(4000)]
    texts.append("<|ENDOFTEXT|>")
    expected = Tokenizer.from_buffer(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    actual = TokenEncoder(tokenizer_json).encode([text.encode() for text in texts])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == [
        enc.ids for enc in expected
    ]


def test_cache_eviction_does_not_change_results():
    misses = []
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[:, ord(" ")] = True
    cache = WordCache(
        lambda words: misses.extend(words) or map(bytes.upper, words), is_boundary, 2000
    )
    texts = [b" the w%d" % (i % 50) for i in range(100)]
    assert [cache.encode([text]) for text in texts] == [
        [text.upper()] for text in texts
    ]
    assert misses.count(b" the") == 1 and misses.count(b" w40") == 2


def test_best_packing_pattern_matches_exhaustive_search():
    rng = random.Random(7)
    for _ in range(300):
        lengths = sorted(rng.sample(range(1, 40), 4), reverse=True)
        histogram, capacity = {
            length: rng.randint(0, 3) for length in lengths
        }, rng.randint(0, 70)
        totals = (
            np.dot(lengths, counts)
            for counts in product(*(range(n + 1) for n in histogram.values()))
        )
        pattern = packing.find_best_packing_pattern(histogram, capacity)
        assert pattern <= Counter(histogram)
        assert sum(pattern.elements()) == max(
            total for total in totals if total <= capacity
        )


def test_plan_is_no_worse_than_best_fit_decreasing_and_has_bounded_size():
    rng = random.Random(8)
    histogram = Counter(
        int(rng.lognormvariate(6.3, 0.9)) % 2048 + 1 for _ in range(20_000)
    )
    free_space = []
    for length in sorted(histogram.elements(), reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else 2048) - length,
        )
    assert sum(
        repeats for _, repeats in packing.generate_packing_patterns(histogram, 2048)
    ) <= len(free_space)

    large_histogram = {
        length: count * 10**6 + rng.randrange(10**6)
        for length, count in histogram.items()
    }
    plan = list(packing.generate_packing_patterns(large_histogram, 2048))
    packed_counts = Counter()
    for pattern, repeats in plan:
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == large_histogram and len(plan) < 3 * 2048
