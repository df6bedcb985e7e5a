"""Tests for top-k search against brute-force scoring of every query-candidate pair."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_matches_sql, assert_rows_equal
from webgloss.llm import queries, top_k

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(query_vectors, candidates, k):
    rows = []
    for query_id, query in query_vectors:
        scores = (
            (sum(map(math.prod, zip(query, vector))), -vec_id)
            for vec_id, vector in candidates
        )
        best = sorted((pair for pair in scores if pair[1] != -query_id), reverse=True)[
            :k
        ]
        rows += [
            (query_id, rank, -neg_id, score)
            for rank, (score, neg_id) in enumerate(best, start=1)
        ]
    return rows


def to_arrow_table(vectors):
    return pa.table(list(zip(*vectors)), names=["vec_id", "vector"])


def test_sample_data_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        queries.nearest_vectors(spark, corpus), corpus, queries.NEAREST_VECTORS_SQL
    )


@pytest.mark.parametrize("largest", [1, 50, 2**29])
def test_pruning_preserves_top_k_results_and_ties(largest):
    rng = random.Random(largest)

    def random_vector():
        return [rng.randint(-largest, largest) // (1 + dim // 3) for dim in range(24)]

    repeated_vector = random_vector()
    candidates = [
        (vec_id, repeated_vector if vec_id % 3 == 0 else random_vector())
        for vec_id in rng.sample(range(9000), 3000)
    ]
    query_vectors = [*candidates[:70], (-1, [0] * 24)]
    actual = top_k.search_cell(
        to_arrow_table(query_vectors), to_arrow_table(candidates), 7
    )
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(
            query_vectors, candidates, 7
        )
    ]
    assert_rows_equal(zip(*actual.to_pydict().values()), expected)


def test_most_pairs_are_pruned_before_scoring_all_dimensions(monkeypatch):
    decay = 0.8 ** np.arange(64)
    vectors = (
        np.random.default_rng(1).normal(size=(20_000, 64)) * 1000 * decay
    ).astype(int)
    candidates = to_arrow_table(list(enumerate(vectors.tolist())))
    original_outer = np.outer
    pair_counts = []
    monkeypatch.setattr(
        np,
        "outer",
        lambda a, b: pair_counts.append(len(a) * len(b)) or original_outer(a, b),
    )
    top_k.search_cell(candidates[:64], candidates, 5)
    assert sum(pair_counts) < 0.2 * 8 * 64 * 20_000


def test_multi_block_search_matches_brute_force(frame):
    rng = random.Random(5)
    candidates = [
        (vec_id, [rng.randint(-2, 2) for _ in range(rng.randint(0, 9))])
        for vec_id in range(200)
    ]
    query_vectors = candidates[::3]
    candidates_df = frame(
        [*candidates, *candidates[:9], (None, [1]), (300, None), (301, [1, None])],
        VECTORS_SCHEMA,
    )
    actual = top_k.top_k(
        frame(query_vectors, VECTORS_SCHEMA), candidates_df, 4, block_components=9 * 30
    )
    assert_rows_equal(actual, brute_force_top_k(query_vectors, candidates, 4))


def test_edge_case_embeddings(frame):
    invalid_embeddings = [None, [1.0, None], [math.nan, 0.0], [-math.inf, 0.0]]
    rows = [
        (i, embedding, "x")
        for i, embedding in enumerate(
            [[0.5, -0.01], [0.26, 1.0], [], *invalid_embeddings]
        )
    ]
    embeddings = frame(rows, "vec_id bigint, embedding array<float>, vector string")
    vectors = top_k.quantise_embeddings(embeddings, 4)
    expected = [(0, [2, -1]), (1, [1, 4]), (2, [])]
    assert_rows_equal(vectors, expected)
    assert_rows_equal(
        top_k.top_k(vectors, vectors, 20), brute_force_top_k(expected, expected, 20)
    )
    empty_df = vectors.filter("false")
    assert top_k.top_k(empty_df, vectors, 1).collect() == []
    assert top_k.top_k(vectors, empty_df, 1).collect() == []
