"""Exact top-k search by inner product, with columnar branch and bound.

Queries and candidates are hash-partitioned into blocks, and one task searches each pair of blocks.
Within a task, candidates are stored in columnar layout and inner products are accumulated a few
dimensions at a time. The contribution of the remaining dimensions is bounded by the product of the
two vectors' remaining norms. Pairs that can no longer exceed their query's k-th score are pruned,
and the rest are compacted (de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data",
2002).
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from webgloss.llm.batches import prepare_workers, to_spark_schema
from webgloss.llm.skew import get_shuffle_partitions
from webgloss.session import materialise

BLOCK_COMPONENTS = 2**21

_MIN_BLOCK_VECTORS = 2048
_DIMENSION_BLOCKS = 8
_QUERY_BATCH_SIZE = 64
_CANDIDATE_BATCH_SIZE = 2048
# Below this fraction of unpruned pairs, a sparse list of pairs is cheaper than a dense matrix.
_SPARSE_DENSITY_THRESHOLD = 0.04
# Sums of products up to this limit are exact in float64.
_FLOAT64_EXACT_LIMIT = 2.0**51
_MATCHES_SCHEMA = pa.schema({"query_id": "int64", "vec_id": "int64", "score": "int64"})


def quantise_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and a ``vector`` of floor(scale * x) for each ``embedding`` component.

    Embeddings that are null, or contain a null or non-finite component, are dropped.
    """
    values = F.col("embedding").cast("array<double>")
    # Spark treats NaN as greater than infinity.
    is_finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = F.transform(values, lambda x: F.floor(x * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` candidates with the highest inner product for each query.

    Both inputs have a ``vec_id`` and an integer ``vector``. Ties are broken by the smaller
    ``vec_id``, and a query never matches its own id. Rows containing a null are dropped, duplicate
    ids keep their greatest vector, and shorter or empty vectors are zero-padded.
    Scores are exact, except that those outside the int64 range are clamped to it.

    Args:
        block_components: target number of vector components per task, from each input.

    Returns:
        ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    prepare_workers(queries.sparkSession)
    query_vectors = _materialise_vectors(queries)
    candidate_vectors = _materialise_vectors(candidates)
    rows_per_block = max(
        block_components
        // max(query_vectors.dimensions, candidate_vectors.dimensions, 1),
        1,
    )
    query_blocks = max(math.ceil(query_vectors.rows / rows_per_block), 1)
    blocks_for_parallelism = min(
        get_shuffle_partitions(candidates) // query_blocks,
        candidate_vectors.rows // _MIN_BLOCK_VECTORS,
    )
    candidate_blocks = max(
        math.ceil(candidate_vectors.rows / rows_per_block), blocks_for_parallelism, 1
    )
    grid = {"query_block": query_blocks, "candidate_block": candidate_blocks}

    cells = _partition_into_grid(query_vectors.table, "query_block", grid).cogroup(
        _partition_into_grid(candidate_vectors.table, "candidate_block", grid)
    )
    matches = cells.applyInArrow(
        lambda left, right: search_cell(left, right, k),
        to_spark_schema(_MATCHES_SCHEMA),
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


class _MaterialisedVectors(NamedTuple):
    table: DataFrame
    rows: int
    dimensions: int


def _materialise_vectors(vectors: DataFrame) -> _MaterialisedVectors:
    is_valid = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    by_id = vectors.filter(is_valid).groupBy(
        F.col("vec_id").cast("bigint").alias("vec_id")
    )
    table = materialise(
        by_id.agg(F.max("vector").cast("array<bigint>").alias("vector")), "vectors"
    )
    return _MaterialisedVectors(
        table, *table.agg(F.count("*"), F.zeroifnull(F.max(F.size("vector")))).first()
    )


def _partition_into_grid(
    vectors: DataFrame, partition_axis: str, grid: dict[str, int]
) -> GroupedData:
    """Hash-partition the vectors along ``partition_axis`` and replicate them along the other axis."""
    for axis, num_blocks in grid.items():
        hashed_block = F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
        all_blocks = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        vectors = vectors.withColumn(
            axis, hashed_block if axis == partition_axis else all_blocks
        )
    return vectors.groupBy(*grid)


class _ColumnarVectors(NamedTuple):
    """Vectors in columnar layout.

    Attributes:
        blocks: one matrix per block of dimensions, with a row of values per dimension.
        remaining: for each block, the norm of each vector over all subsequent blocks.
    """

    ids: np.ndarray
    blocks: list[np.ndarray]
    remaining: np.ndarray

    def part(self, start: int, end: int) -> _ColumnarVectors:
        blocks = [block[:, start:end] for block in self.blocks]
        return _ColumnarVectors(
            self.ids[start:end], blocks, self.remaining[:, start:end]
        )


class _ScoredPairs(NamedTuple):
    """Parallel arrays of query index, candidate id and score."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


def search_cell(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` candidates for each query within one grid cell."""
    if not len(queries) or not len(candidates):
        return _MATCHES_SCHEMA.empty_table()
    query_vectors, candidate_vectors = _to_columnar(
        queries, candidates.sort_by("vec_id")
    )
    batches = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        query_batch = query_vectors.part(start, start + _QUERY_BATCH_SIZE)
        top_pairs = _find_top_pairs(query_batch, candidate_vectors, k)
        scores = top_pairs.scores.clip(-(2**63), 2**63 - 1).astype(np.int64)
        batches.append(
            pa.record_batch(
                [query_batch.ids[top_pairs.queries], top_pairs.ids, scores],
                schema=_MATCHES_SCHEMA,
            )
        )
    return pa.Table.from_batches(batches)


def _to_columnar(*tables: pa.Table) -> list[_ColumnarVectors]:
    """Convert the tables to columnar layout, with the highest-energy dimensions first."""
    list_arrays = [table["vector"].combine_chunks() for table in tables]
    lengths = [vectors.value_lengths().to_numpy() for vectors in list_arrays]
    width = max(*(length.max() for length in lengths), _DIMENSION_BLOCKS)
    matrices = [np.zeros((len(table), width), np.int64) for table in tables]
    for matrix, vectors, length in zip(matrices, list_arrays, lengths):
        matrix[np.arange(width) < length[:, None]] = vectors.flatten().to_numpy()

    squares = [np.square(matrix, dtype=float) for matrix in matrices]
    energy = math.prod(squared.mean(axis=0) for squared in squares)
    blocks = np.array_split(np.argsort(-energy), _DIMENSION_BLOCKS)
    score_bound = math.prod(math.sqrt(squared.sum(axis=1).max()) for squared in squares)
    dtype = float if score_bound < _FLOAT64_EXACT_LIMIT else object

    def convert_table(
        table: pa.Table, matrix: np.ndarray, squared: np.ndarray
    ) -> _ColumnarVectors:
        values = [np.ascontiguousarray(matrix[:, block].T, dtype) for block in blocks]
        next_squared_norms = [squared[:, block].sum(axis=1) for block in blocks[1:]] + [
            np.zeros(len(table))
        ]
        # Inflate the norms slightly so that rounding error never makes a bound too tight.
        remaining = np.sqrt(np.cumsum(next_squared_norms[::-1], axis=0)[::-1]) * (
            1 + 1e-9
        )
        return _ColumnarVectors(table["vec_id"].to_numpy(), values, remaining)

    return list(map(convert_table, tables, matrices, squares))


def _find_top_pairs(
    queries: _ColumnarVectors, candidates: _ColumnarVectors, k: int
) -> _ScoredPairs:
    """Scan candidates in ascending id order, so each must strictly exceed the k-th score."""
    dtype = queries.blocks[0].dtype
    thresholds = np.full(len(queries.ids), -math.inf, dtype)
    top_pairs = _ScoredPairs(
        np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, dtype)
    )
    start = 0
    while start < len(candidates.ids):
        end = start + min(start + k + 1, _CANDIDATE_BATCH_SIZE)
        new_pairs = _find_pairs_above_threshold(
            queries, candidates.part(start, end), thresholds
        )
        pairs = _ScoredPairs(*map(np.concatenate, zip(top_pairs, new_pairs)))
        order = np.lexsort((pairs.ids, -pairs.scores, pairs.queries))
        rank = np.arange(len(order)) - np.searchsorted(
            pairs.queries[order], pairs.queries[order]
        )
        top_pairs = _ScoredPairs(*(column[order[rank < k]] for column in pairs))
        kth_indices = order[rank == k - 1]
        thresholds[pairs.queries[kth_indices]] = pairs.scores[kth_indices] + 1
        start = end
    return top_pairs


def _find_pairs_above_threshold(
    queries: _ColumnarVectors, candidates: _ColumnarVectors, thresholds: np.ndarray
) -> _ScoredPairs:
    """Return the pairs whose score is at least their query's threshold."""
    block_iter = zip(
        queries.blocks, candidates.blocks, queries.remaining, candidates.remaining
    )
    scores = np.zeros((len(queries.ids), len(candidates.ids)), thresholds.dtype)
    for query_values, candidate_values, query_norms, candidate_norms in block_iter:
        scores += query_values.T @ candidate_values
        is_viable = (
            np.outer(query_norms, candidate_norms) >= thresholds[:, None] - scores
        )
        if np.count_nonzero(is_viable) < _SPARSE_DENSITY_THRESHOLD * is_viable.size:
            break

    query_idx, candidate_idx = np.nonzero(
        is_viable & (queries.ids[:, None] != candidates.ids)
    )
    scores = scores[query_idx, candidate_idx]
    for query_values, candidate_values, query_norms, candidate_norms in block_iter:
        scores += (query_values[:, query_idx] * candidate_values[:, candidate_idx]).sum(
            axis=0
        )
        is_viable = (
            query_norms[query_idx] * candidate_norms[candidate_idx]
            >= thresholds[query_idx] - scores
        )
        query_idx = query_idx[is_viable]
        candidate_idx = candidate_idx[is_viable]
        scores = scores[is_viable]
    return _ScoredPairs(query_idx, candidates.ids[candidate_idx], scores)
