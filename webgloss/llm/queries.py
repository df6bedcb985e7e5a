"""Corpus-level queries that run each operator on a data directory with production settings.

Each query takes ``(spark, data_dir)`` and returns a compact result, with digests instead of full
texts, for auditing a run or comparing it with another. Where the result can be expressed in SQL, a
DuckDB reference query follows the function. The reference queries are not designed to scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.llm import (
    exact_dedup,
    licenses,
    packing,
    quality,
    sentence_pieces,
    simhash,
    substring_dedup,
    top_k,
    toxicity,
    warc,
)
from webgloss.llm.corpus import read_table
from webgloss.llm.vocabularies import resolve_vocabulary_path
from webgloss.session import create_temp_dir

PACKING_VOCABULARY = "word_bpe_49k.json"
SENTENCE_PIECE_MODEL = "piece_bpe_32k.model"

# Fold count and held-out fold index, so that each classifier can be evaluated on unseen labels.
QUALITY_FOLDS = {"folds": 5, "held_out": 0}
TOXICITY_FOLDS = {"folds": 4, "held_out": 2}


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = top_k.quantise_embeddings(
        read_table(spark, data_dir, "embeddings"), scale=64
    )
    return top_k.top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 20
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return exact_dedup.find_duplicates(read_table(spark, data_dir, "documents"))


EXACT_DUPLICATES_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS content
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY content)
"""


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all pages to ``output`` or a temp directory, and summarise the records read back."""
    archive_dir = output or create_temp_dir(spark, "warc")
    index = warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_records(index, archive_dir).select(
        "page_id",
        F.coalesce(F.length("payload"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original,
        strlen(payload) >= 100 AND page_id <> original AS is_revisit
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN is_revisit THEN original END AS refers_to
FROM payloads
"""


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return their positions and checksums."""
    pieces = packing.tokenize_and_split(
        docs, resolve_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the ``packing_plan`` for all documents."""
    return packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of duplicate words removed and a digest of the remainder."""
    deduplicated = substring_dedup.find_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    whitespace_pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    normalised_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), whitespace_pattern, " "
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalised_text), 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 20 THEN string_agg(word, ' ') OVER ahead END AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
    SELECT *, phrase IS NOT NULL
        AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
), kept AS (
    SELECT * FROM repeats
    QUALIFY NOT bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING)
), remains AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM kept
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN remains USING (doc_id)
"""


def _is_held_out(folds: int, held_out: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == held_out


def _to_predictions(
    scores: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(
        ~_is_held_out(**QUALITY_FOLDS)
    )
    return labels.filter("quality = 1").select("doc_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using only positive labels."""
    features = quality.compute_text_statistics(read_table(spark, data_dir, "documents"))
    model = quality.fit_quality_model(features, trusted_documents(spark, data_dir))
    scores = quality.score_quality(features, model)
    return _to_predictions(scores, _is_held_out(**QUALITY_FOLDS), quality.THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_held_out(**TOXICITY_FOLDS)
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("toxic").alias("label")
    )
    model = toxicity.fit_toxicity_model(docs, labels.filter(~is_held_out))
    return _to_predictions(
        toxicity.score_toxicity(docs, model), is_held_out, toxicity.THRESHOLD
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip losslessly."""
    model_path = resolve_vocabulary_path(SENTENCE_PIECE_MODEL, tokenizer_dir)
    encoded = sentence_pieces.encode(
        read_table(spark, data_dir, "documents"), model_path, check=True
    )
    return encoded.select(
        "doc_id", F.array_size("ids").alias("n_tokens"), "ids", "is_lossless"
    )


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence, if any, and the names of all its matches."""
    matches = licenses.find_licenses(read_table(spark, data_dir, "documents"))
    license_names = F.col("licenses.license").alias("licenses")
    return matches.withColumn("best", F.get("licenses", 0)).select(
        "doc_id", "best.*", license_names
    )
