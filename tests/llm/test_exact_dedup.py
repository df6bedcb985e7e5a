"""Tests for exact deduplication against a dictionary-based reference implementation."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_rows_equal
from webgloss.llm import exact_dedup, queries


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        if doc_id is not None:
            groups[(text or "").encode().lower()].append(doc_id)
    return [
        (doc_id, max(ids), len(ids), rank == 0, hashlib.sha256(content).hexdigest())
        for content, ids in groups.items()
        for rank, doc_id in enumerate(sorted(ids, reverse=True))
    ]


EDGE_CASE_ROWS = [
    *[(1, "Kalo"), (2, "kALO"), (3, "kalo "), (4, "É"), (5, "é"), (6, None), (-7, "")],
    *[
        (8, "twice"),
        (8, "twice"),
        (None, "kalo"),
        (9, "x" * 5_000_000),
        (10, "X" * 5_000_000),
    ],
]


def test_sample_data_matches_reference_sql(spark, corpus):
    actual = queries.exact_duplicates(spark, corpus)
    assert_matches_sql(actual, corpus, queries.EXACT_DUPLICATES_SQL)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_rows_and_conflicting_columns(cluttered, rows):
    docs = cluttered(rows)
    expected = reference_exact_dedup(rows)
    assert_rows_equal(exact_dedup.find_duplicates(docs, table_bytes=1000), expected)
    deduped_docs = exact_dedup.drop_duplicates(docs)
    assert deduped_docs.columns == docs.columns
    kept_ids = {doc_id for doc_id, _, _, is_kept, _ in expected if is_kept}
    assert_rows_equal(
        deduped_docs, {row for row in docs.collect() if row[0] in kept_ids}
    )


def test_hot_key_is_spread_across_partitions(documents, settings):
    rows = [
        (n, ("Hot", "hOT")[n % 2] if n % 3 == 0 else f"text {n // 2}")
        for n in range(9000)
    ]
    rows += [(8997, "hot"), *((10_000 + n, "Éé"[n % 2]) for n in range(2000))]
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(overrides):
        actual = exact_dedup.find_duplicates(documents(rows))
        assert_rows_equal(actual, reference_exact_dedup(rows))
        partition_counts = (
            actual.filter("group_size > 3000").groupBy(F.spark_partition_id()).count()
        )
        assert partition_counts.agg(F.max("count")).first()[0] < 1500


def test_oversized_buckets_are_split_recursively(tmp_path, monkeypatch):
    rng = random.Random(1)
    depths = []
    original_spill = exact_dedup._spill
    monkeypatch.setattr(
        exact_dedup,
        "_spill",
        lambda *args, seed: depths.append(seed) or original_spill(*args, seed),
    )
    rows = [
        (n, rng.choice(["copy", f"Text {rng.randrange(1500)}"])) for n in range(6000)
    ]
    ids, texts = zip(*rows)
    records = pa.table({"doc_id": ids, "text": texts, "copies": [1] * len(rows)})
    deduplicator = exact_dedup.GraceHashDeduplicator(
        f"file:{tmp_path}", table_bytes=3000
    )
    result = pa.Table.from_batches(
        list(deduplicator.judge(iter(records.to_batches(100))))
    )
    actual = zip(*result.drop_columns(["text", "copies"]).to_pydict().values())
    assert_rows_equal(actual, reference_exact_dedup(rows))
    assert max(depths) > 1 and not list(tmp_path.iterdir())


def test_hash_collisions_do_not_merge_distinct_texts():
    table = exact_dedup.ContentHashTable(hash_of=len)
    groups = [table.group_of(b"%03d" % (i % 300)) for i in range(900)]
    assert table.groups == 300
    assert all(group is groups[i % 300] for i, group in enumerate(groups))
