"""Stage-by-stage tests of the corpus pipeline on sample data with injected test documents."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import get_broadcast_join_types
from tests.support import assert_rows_equal, executed_plans, run_sql
from webgloss.llm.corpus import read_table
from webgloss.session import materialise

JUNK, NULL, COPY, NEAR_COPY, QUOTING = range(10_001, 10_006)


@pytest.fixture(scope="module")
def stages(spark, tiny, tmp_path_factory):
    """Return the source ids of the injected documents, and each stage's output keyed by id."""
    sql = """SELECT min(doc_id), text FROM documents LEFT JOIN labels USING (doc_id)
        WHERE n_chars > 3000 GROUP BY text HAVING count(*) = 1 AND min(quality) = 1 ORDER BY 1"""
    (
        (exact_id, exact_text),
        (near_id, near_text),
        (quoted_id, quoted_text),
        (_, other_text),
        *_,
    ) = run_sql(tiny, sql)[1]
    injected_texts = {
        JUNK: "CHEAP!!! $$$ " * 200,
        NULL: None,
        COPY: exact_text.replace("e", "E", 1),
        NEAR_COPY: near_text.replace(" ", "  ", 1),
        QUOTING: " ".join(
            other_text.split()[:300][::-1] + quoted_text.split()[100:160]
        ),
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    table = pq.read_table(f"{tiny}/documents.parquet")
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()]
    table = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
    pq.write_table(table, data_dir / "documents.parquet")
    shutil.copy(f"{tiny}/labels.parquet", data_dir)

    docs, results = read_table(spark, str(data_dir), "documents"), []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == table.column_names
        docs = materialise(stage(spark, docs, str(data_dir)), name)
        results.append({row.doc_id: row for row in docs.collect()})
    return (exact_id, near_id, quoted_id), results


def test_each_stage_drops_only_its_target_documents(stages):
    (exact_id, near_id, quoted_id), (
        filtered,
        exact_deduped,
        near_deduped,
        substring_deduped,
        packed,
    ) = stages
    case_ids = {JUNK, NULL, COPY, NEAR_COPY, QUOTING, exact_id, near_id, quoted_id}
    assert case_ids - filtered.keys() == {JUNK, NULL}
    assert case_ids & filtered.keys() - exact_deduped.keys() == {exact_id}
    assert case_ids & exact_deduped.keys() - near_deduped.keys() == {NEAR_COPY}
    assert near_deduped.keys() == substring_deduped.keys() == packed.keys()
    assert all(row == filtered[doc_id] for doc_id, row in near_deduped.items())


def test_repeated_passage_is_removed_from_later_document(stages):
    _, (_, _, near_deduped, substring_deduped, _) = stages
    assert (
        substring_deduped[QUOTING].text.split()
        == near_deduped[QUOTING].text.split()[:300]
    )
    assert all(row.n_chars == len(row.text) for row in substring_deduped.values())
    assert sum(
        row == near_deduped[doc_id] for doc_id, row in substring_deduped.items()
    ) > 0.7 * len(substring_deduped)


def test_near_duplicates_are_dropped_without_broadcast_joins(
    spark, documents, tmp_path
):
    rows = [(n, f"text {n % 50}") for n in range(200)]
    docs = materialise(documents(rows), "documents")
    with executed_plans(spark) as plans:
        assert_rows_equal(
            corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path)), rows[:50]
        )
    assert get_broadcast_join_types(plans) == set()


def test_empty_corpus_produces_empty_output(spark, tiny, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_schema(f"{tiny}/{name}").empty_table(), tmp_path / name)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.collect() == [] and "sequence_id" in packed.columns
