"""Detect licence notices in documents using only built-in Spark functions.

1. Split each text's word shingles into overlapping windows and compute MinHash LSH bands for each
   window. Split the templates into chunks short enough that any occurrence fits within a window.
2. A template becomes a candidate when one of its chunks shares a band with a window. The number of
   bands is derived from the minimum similarity between a chunk and a window that contains it.
3. Verify candidates by comparing the shingles around each window with the template's shingles as
   strings. A template matches if the document contains enough of its shingles.

The templates are broadcast, so only the text around candidate windows is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webgloss.llm.corpus import filter_non_null_ids, select_id_and_text
from webgloss.llm.license_notices import NOTICES
from webgloss.operators.columns import with_columns_evaluated_once

SHINGLE_WORDS = 3
MIN_CONTAINMENT = 0.8
MAX_TEMPLATE_BYTES = 2**20

# Candidate windows are verified in fixed-size sections of words, with a margin on both sides.
_SECTION_WORDS = 32
_MARGIN_WORDS = 32
# Placeholder for variable text in a template.
_GAP = r"\.\.\."


@dataclass(frozen=True)
class LshConfig:
    """Windowing and MinHash LSH parameters for candidate retrieval.

    Attributes:
        window: the number of shingles per window.
        stride: the number of shingles between the starts of consecutive windows.
        rows: the number of MinHash values per band.
        recall: the minimum probability that a window collides with a template chunk it contains.
            Determines the number of bands.
    """

    window: int = 6
    stride: int = 4
    rows: int = 1
    recall: float = 0.999

    @property
    def piece(self) -> int:
        """Template chunk size: the longest run of shingles guaranteed to fit within one window."""
        return self.window - self.stride + 1

    @property
    def bands(self) -> int:
        """Bands needed to reach ``recall`` for a one-shingle chunk (similarity 1 / ``window``)."""
        return math.ceil(
            math.log(1 - self.recall) / math.log(1 - self.window**-self.rows)
        )

    def collision_probability(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands


def find_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = NOTICES,
    *,
    min_containment: float = MIN_CONTAINMENT,
    banding: LshConfig = LshConfig(),
) -> DataFrame:
    """Return the licences detected in each document.

    Words are case-insensitive runs of letters and digits. A match is dropped if a better match
    covers all of its shingles, since notices for different versions of a licence largely overlap.

    Null and empty texts match no licence. Rows with the same ``doc_id`` are treated as one
    document, and rows with a null ``doc_id`` are ignored.

    Args:
        templates: pairs of licence name and notice text. Each text needs at least three words and
            may use ``...`` as a placeholder. Their total size is limited to ``MAX_TEMPLATE_BYTES``.
        min_containment: the minimum fraction of a template's distinct shingles that must match.

    Returns:
        ``doc_id`` and ``licenses``, an array of ``license`` and ``containment``, best match first.
    """
    if sum(len(text.encode()) for _, text in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(f"the templates may have at most {MAX_TEMPLATE_BYTES} bytes")
    valid_docs = filter_non_null_ids(select_id_and_text(docs))
    segments = _split_templates(docs.sparkSession, templates)
    sections = _find_candidate_sections(valid_docs, segments, banding)
    matches = _compute_containment(sections, segments).filter(
        F.col("containment") >= min_containment
    )
    licenses = F.coalesce("licenses", F.array()).alias("licenses")
    doc_ids = valid_docs.select("doc_id").distinct()
    return doc_ids.join(_select_best_matches(matches), "doc_id", "left").select(
        "doc_id", licenses
    )


def _words(text_col: str) -> Column:
    return F.array_remove(F.split(F.lower(text_col), r"[^\p{L}\p{N}]+"), "")


def _build_shingles(words_col: str) -> Column:
    def build_shingle(_: Column, index: Column) -> Column:
        return F.array_join(F.slice(words_col, index + 1, SHINGLE_WORDS), " ")

    return F.slice(
        F.transform(words_col, build_shingle), 1, F.size(words_col) - SHINGLE_WORDS + 1
    )


def _split_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Split templates at placeholders into rows of ``template``, ``license`` and ``words``."""
    names, texts = (
        F.lit([pair[i] for pair in templates]).cast("array<string>") for i in (0, 1)
    )
    indexed = spark.range(1, numPartitions=1).select(
        F.posexplode(texts).alias("template", "text")
    )
    segments = indexed.withColumn("text", F.explode(F.split("text", _GAP)))
    segments = with_columns_evaluated_once(segments, words=_words("text")).filter(
        F.size("words") >= SHINGLE_WORDS
    )
    return segments.select(
        "template", names[F.col("template")].alias("license"), "words"
    )


def _with_lsh_bands(
    df: DataFrame, window_size: int, stride: int, banding: LshConfig
) -> DataFrame:
    """Return one row per shingle window and LSH ``band``, with its ``start`` index in ``words``."""
    starts = F.sequence(F.lit(0), F.size("words") - SHINGLE_WORDS, F.lit(stride))
    word_cols = [f"word{i}" for i in range(window_size + SHINGLE_WORDS - 1)]
    word_hashes = {
        name: F.xxhash64(F.get("words", F.col("start") + i))
        for i, name in enumerate(word_cols)
    }
    # Pad past the end of the text with the window's first shingle, which does not affect MinHash.
    shingle_hashes = {
        f"shingle{i}": F.when(
            F.col("start") + i + SHINGLE_WORDS <= F.size("words"),
            F.xxhash64(*word_cols[i : i + SHINGLE_WORDS]),
        ).otherwise(F.xxhash64(*word_cols[:SHINGLE_WORDS]))
        for i in range(window_size)
    }
    seeds = F.lit(list(range(0, banding.bands * banding.rows, banding.rows))).cast(
        "array<bigint>"
    )

    def compute_minhash(seed: Column) -> Column:
        hashes = (F.xxhash64(F.col(name).bitwiseXOR(seed)) for name in shingle_hashes)
        return F.least(F.lit(2**63 - 1), *hashes)

    minhashes = [compute_minhash(F.col("seed") + row) for row in range(banding.rows)]
    return (
        df.withColumn("start", F.explode(starts))
        .withColumns(word_hashes)
        .withColumns(shingle_hashes)
        .withColumn("seed", F.explode(seeds))
        .select(*df.columns, "start", F.xxhash64(*minhashes).alias("band"))
    )


def _find_candidate_sections(
    docs: DataFrame, segments: DataFrame, banding: LshConfig
) -> DataFrame:
    """Return the ``words`` around each window that shares a band with a ``template`` chunk."""
    chunk_bands = _with_lsh_bands(segments, banding.piece, banding.piece, banding)
    lsh_index = chunk_bands.select("band", "template").distinct()
    tokenized = with_columns_evaluated_once(docs, words=_words("text")).filter(
        F.size("words") >= SHINGLE_WORDS
    )
    windows = _with_lsh_bands(
        tokenized.drop("text"), banding.window, banding.stride, banding
    )
    section_start = F.greatest(
        F.col("start") - F.col("start") % _SECTION_WORDS - _MARGIN_WORDS, F.lit(0)
    )
    section = F.slice(
        "words", section_start + 1, _SECTION_WORDS + 2 * _MARGIN_WORDS
    ).alias("words")
    return (
        windows.join(F.broadcast(lsh_index), "band")
        .select("doc_id", "template", section)
        .distinct()
    )


def _compute_containment(sections: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute the shingles ``found`` and the ``containment`` per document and candidate template."""
    templates = segments.groupBy("template", "license").agg(
        F.array_distinct(F.flatten(F.collect_list(_build_shingles("words")))).alias(
            "shingles"
        )
    )
    template_shingles = templates.select(
        "template",
        "license",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    doc_shingles = sections.select(
        "doc_id", "template", F.explode(_build_shingles("words")).alias("shingle")
    )
    return (
        doc_shingles.join(F.broadcast(template_shingles), ["template", "shingle"])
        .groupBy("doc_id", "template", "license", "size")
        .agg(F.collect_set("shingle").alias("found"))
        .withColumn("containment", F.size("found") / F.col("size"))
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Rank each document's matches (at most one per template) and drop the redundant ones."""
    sort_key = F.struct(
        -F.col("containment"), -F.col("size"), "license", "containment", "found"
    )
    ranked = matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(sort_key)).alias("ranked")
    )

    def is_non_redundant(match: Column, index: Column) -> Column:
        def supersedes_match(better_match: Column) -> Column:
            uncovered = F.array_except(match["found"], better_match["found"])
            return (better_match["license"] == match["license"]) | (
                F.size(uncovered) == 0
            )

        return ~F.exists(F.slice("ranked", 1, index), supersedes_match)

    def select_output_fields(match: Column) -> Column:
        return F.struct(
            *(match[name].alias(name) for name in ("license", "containment"))
        )

    licenses = F.transform(F.filter("ranked", is_non_redundant), select_output_fields)
    return ranked.select("doc_id", licenses.alias("licenses"))
