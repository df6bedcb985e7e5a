"""Read and sample corpus tables, and normalise the columns shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.session import apply_defaults
from webgloss.sources import catalog, storage

_SAMPLING_MARGIN = 1.1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    apply_defaults(spark)
    return spark.read.parquet(storage.literal(catalog.table_path(data_dir, name)))


def utf8_bytes(column_name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return (
        F.coalesce(F.col(column_name).cast("string"), F.lit(""))
        .cast("binary")
        .alias(column_name)
    )


def with_safe_column_names(docs: DataFrame) -> DataFrame:
    """Cast ``doc_id`` and ``text``, and rename all other columns to avoid name collisions.

    Use ``toDF(*docs.columns)`` to restore the original names.
    """
    safe_names = [
        name if name in ("doc_id", "text") else f"_carried{index}"
        for index, name in enumerate(docs.columns)
    ]
    casts = {
        "doc_id": F.col("doc_id").cast("bigint"),
        "text": F.col("text").cast("string"),
    }
    return docs.toDF(*safe_names).withColumns(casts)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return with_safe_column_names(docs).select("doc_id", "text")


def filter_non_null_ids(docs: DataFrame) -> DataFrame:
    """Apply ``with_safe_column_names`` and drop rows with a null ``doc_id``."""
    return with_safe_column_names(docs).filter(F.col("doc_id").isNotNull())


def deterministic_sample(df: DataFrame, max_rows: int, seed: str) -> DataFrame:
    """Sample up to ``max_rows`` rows by hashing ``doc_id``, reproducibly for a given ``seed``."""
    uniform_hash = F.xxhash64("doc_id", F.lit(seed)) / 2.0**64 + 0.5
    # Without this prefilter, every task would send its own ``max_rows`` candidates.
    candidates = df.filter(
        uniform_hash <= _SAMPLING_MARGIN * max_rows / max(df.count(), 1)
    )
    return candidates.orderBy(uniform_hash, *df.columns).limit(max_rows)


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows of ``doc_id`` and a binary ``label``.

    Rows with a null or a label other than 0 or 1 are ignored. If a document has conflicting
    labels, 1 takes precedence.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    deduplicated = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    return deterministic_sample(deduplicated, max_rows, "labels")
