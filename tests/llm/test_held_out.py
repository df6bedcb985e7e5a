"""Tests for held-out accuracy and label leakage in the quality and toxicity classifiers."""

import shutil
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows_equal, run_sql
from webgloss.llm import queries

parametrize_classifiers = pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.quality_scores, "quality", 5, 0),
        (queries.toxicity_scores, "toxic", 4, 2),
    ],
)


def is_held_out(doc_id, folds, fold):
    return zlib.crc32(str(doc_id).encode()) % folds == fold


@parametrize_classifiers
def test_accuracy(spark, samples, query, label, folds, fold):
    data_dir = str(samples / "sf0.1")
    sql = f"SELECT doc_id, {label} FROM documents LEFT JOIN labels USING (doc_id)"
    labels = dict(run_sql(data_dir, sql)[1])
    rows = query(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    for row in rows:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        assert row.held_out == is_held_out(row.doc_id, folds, fold)
    for true_label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels[row.doc_id] == true_label
        ]
        correct = [row.predicted == true_label for row in held_out_rows]
        assert sum(correct) > (0.99 if len(correct) > 400 else 0.92) * len(correct)


@parametrize_classifiers
def test_held_out_labels_do_not_affect_scores(
    spark, tiny, tmp_path, query, label, folds, fold
):
    labels = pq.read_table(f"{tiny}/labels.parquet").to_pylist()
    for row in labels:
        row[label] ^= is_held_out(row["doc_id"], folds, fold)
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    shutil.copy(f"{tiny}/documents.parquet", tmp_path)
    assert_rows_equal(query(spark, str(tmp_path)), query(spark, tiny))
