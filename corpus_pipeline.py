"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. Its
output is written to Parquet and read back as the next stage's ``docs``, so losing an executor only
recomputes part of one stage. Every stage except the last preserves its input columns.

Rows with a null ``doc_id`` are dropped by the first deduplication stage. Null and empty texts are
dropped by the quality filter, and later stages treat null as empty. Empty input gives empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.llm import (
    exact_dedup,
    packing,
    quality,
    queries,
    simhash,
    substring_dedup,
)
from webgloss.llm.corpus import read_table
from webgloss.llm.vocabularies import resolve_vocabulary_path
from webgloss.session import build_session, materialise

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the positives in ``labels``."""
    trusted_docs = queries.trusted_documents(spark, sf_dir)
    model = quality.fit_quality_model(
        quality.compute_text_statistics(docs), trusted_docs
    )
    return quality.drop_low_quality(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest id."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of 20 or more words. A text may end up empty."""
    deduped_docs = substring_dedup.remove_repeated_passages(docs, window=20)
    if "n_chars" not in docs.columns:
        return deduped_docs
    return deduped_docs.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every piece of every document to a sequence of at most 2,048 tokens."""
    return queries.packing_plan(docs)


STAGES = [
    ("quality_filter", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing plan."""
    return _apply_stages(spark, sf_dir, STAGES)


def build_training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row of token ids for each sequence in the packing plan from ``run``."""
    docs = _apply_stages(spark, sf_dir, STAGES[:-1])
    pieces = packing.tokenize_and_split(
        docs, resolve_vocabulary_path(queries.PACKING_VOCABULARY)
    )
    return packing.build_sequences(packing.pack_pieces(pieces))


def _apply_stages(
    spark: SparkSession, sf_dir: str, stages: list[tuple[str, Stage]]
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("corpus", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="the Parquet folder to create")
    arguments = parser.parse_args()
    build_training_sequences(build_session(), arguments.corpus).write.parquet(
        arguments.output
    )
