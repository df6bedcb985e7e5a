"""Tests for SimHash clustering against brute-force pairwise comparison of fingerprints."""

import random
from itertools import combinations, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.support import (
    get_broadcast_join_types,
    reference_connected_components,
    load_texts,
)
from tests.support import assert_rows_equal, executed_plans
from webgloss.llm import queries, simhash
from webgloss.llm.components import connected_components


def bit_by_bit(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = [sum(h >> bit & 1 for h in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def brute_force_clusters(fingerprints, max_distance=3):
    pairs = combinations(fingerprints, 2)
    edges = (
        pair
        for pair in pairs
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= max_distance
    )
    return reference_connected_components(fingerprints, edges)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_sample_data_with_variants_matches_brute_force(spark, tiny, tmp_path):
    texts = [
        text + suffix
        for text in load_texts(tiny).values()
        for suffix in ("", " and so on")
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    fingerprints = dict(enumerate(map(bit_by_bit, texts)))
    clusters = brute_force_clusters(fingerprints)
    assert len(set(clusters.values())) < len(set(fingerprints.values()))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", cluster_id)
        for doc_id, cluster_id in clusters.items()
    ]
    assert_rows_equal(queries.near_duplicate_groups(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "ONE\x0btwo",
        "É\xa0é a b c",
        "a b a b a b",
        "x y " * 40_000 + "z",
    ],
    ids=len,
)
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text.encode()) == to_signed_int64(bit_by_bit(text))


@pytest.mark.parametrize(("max_distance", "bucket_size"), [(3, 256), (3, 2), (4, 5)])
def test_oversized_buckets_do_not_lose_edges(frame, max_distance, bucket_size):
    rng, fingerprints = random.Random(2), {}
    for varying_bits in (
        range(64),
        range(20),
        range(40, 64),
        range(24, 44),
        range(0, 64, 3),
    ):
        base_fingerprint = rng.getrandbits(64)
        for _ in range(120):
            flipped_bits = rng.sample(varying_bits, rng.choice([0, 2, 5, 6, 7, 8]))
            fingerprints[rng.getrandbits(40)] = base_fingerprint ^ sum(
                1 << bit for bit in flipped_bits
            )
    df = frame(
        [(doc_id, to_signed_int64(fingerprints[doc_id])) for doc_id in fingerprints],
        "doc_id bigint, fingerprint bigint",
    )
    actual = simhash.group_fingerprints(df, max_distance, bucket_size)
    assert_rows_equal(
        actual.drop("fingerprint"),
        brute_force_clusters(fingerprints, max_distance).items(),
    )


def test_clustering_corpus_uses_no_broadcast_joins(spark, tmp_path):
    table = pa.table(
        {"doc_id": range(200), "text": [f"text {n % 50}" for n in range(200)]}
    )
    pq.write_table(table, tmp_path / "documents.parquet")
    with executed_plans(spark) as plans:
        clusters = queries.near_duplicate_groups(spark, str(tmp_path))
        assert_rows_equal(
            clusters.drop("fingerprint"), [(n, n % 50) for n in range(200)]
        )
    assert get_broadcast_join_types(plans) == set()


def test_chain_with_oversized_buckets_broadcasts_only_bucket_keys(
    spark, frame, settings
):
    nodes = random.Random(4).sample(range(24), 24)
    chain = [(node, 2**bits - 1) for bits, node in enumerate(nodes)]
    df = frame(chain, "doc_id bigint, fingerprint bigint")
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": False}
    with settings(no_coalesce_conf), executed_plans(spark) as plans:
        clusters = simhash.group_fingerprints(df, max_distance=1, bucket_size=20)
        assert_rows_equal(clusters.drop("fingerprint"), [(node, 0) for node in nodes])
    assert any("coalesce(least_parent" in plan for plan in plans)
    assert get_broadcast_join_types(plans) == {"LeftAnti", "LeftSemi"}


def test_edge_case_rows_and_conflicting_columns(cluttered):
    rows = [
        (4, None),
        (3, ""),
        (5, " "),
        (7, "a b c d"),
        (7, "a b c d"),
        (8, "A  b c D"),
        (9, "e"),
    ]
    docs = cluttered([*rows, (None, "e")])
    expected = [(4, 3), (3, 3), (5, 3), (7, 7), (7, 7), (8, 7), (9, 9)]
    assert_rows_equal(simhash.find_near_duplicates(docs).drop("fingerprint"), expected)
    deduped_docs = simhash.drop_near_duplicates(docs)
    assert deduped_docs.columns == docs.columns
    assert_rows_equal(
        deduped_docs, {row for row in docs.collect() if row[0] in (3, 7, 9)}
    )


def test_empty_input(documents):
    assert simhash.find_near_duplicates(documents([])).collect() == []


def test_connected_components_of_chains_and_hubs_across_partitions(frame, settings):
    rng = random.Random(3)
    nodes = rng.sample(range(-1000, 1000), 700)
    edges = [*pairwise(nodes[:100]), *((999, node) for node in nodes[100:400])]
    edges += [rng.sample(nodes[400:], 2) for _ in range(150)]
    adjacency = frame(
        [(src, [dst]) for src, dst in edges], "node bigint, neighbours array<bigint>"
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        actual = connected_components(adjacency.repartition(8, "node"))
    expected = reference_connected_components([*nodes, 999], edges)
    assert_rows_equal(
        actual, [(node, root) for node, root in expected.items() if node != root]
    )
