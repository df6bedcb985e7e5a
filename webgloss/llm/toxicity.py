"""Toxicity scoring with a fuzzy-matched lexicon that accounts for misspellings and quotation.

1. The lexicon holds a few common insults, plus the most predictive words and stems of each toxic
   training text. Stems also cover inflected forms that do not occur in the training data.
2. Every word of a text is matched against it; see :mod:`webgloss.llm.fuzzy_lexicon`. Each match is
   weighted by its context window; see :mod:`webgloss.llm.term_contexts`.
3. Each term's reliability at each edit distance is estimated from the training texts. Fuzzy matches
   get no weight if the term's near neighbours are everyday words, and almost the term's own weight
   if they do not occur in the training data.
4. A logistic regression maps the total and per-word evidence to a probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webgloss.llm.batches import map_batches, get_text_bytes
from webgloss.llm.corpus import select_id_and_text, sample_labels
from webgloss.llm.fuzzy_lexicon import EDIT_LENGTH_THRESHOLDS
from webgloss.llm.learning import fit_logistic, sigmoid
from webgloss.llm.term_contexts import TermHits, TermFinder, extract_candidate_terms
from webgloss.session import materialise

THRESHOLD = 0.3
SAMPLE_SIZE = 30_000
LEXICON_SIZE = 500

# Common English insults, which count as evidence even without labelled data.
SEED_TERMS = tuple(
    "asshole bastard bitch cretin dumbass idiot imbecile jackass moron scumbag".split()
)

_TERMS_PER_TEXT = 5
# The prior on a term's reliability at each edit distance has a pseudo-count of _PRIOR_TEXTS texts.
# Its mean is _DECAY_PER_EDIT times the term's reliability at the previous edit distance.
_PRIOR_TEXTS = 2
_DECAY_PER_EDIT = 0.8
_SMOOTHING_WORDS = 50
# The weights used without training data, and the strength of the regularisation towards them.
_PRIOR_WEIGHTS = np.array([-5.0, 2.0, 3.0])
_REGULARISATION_STRENGTH = 0.1

_HIT_TYPE = pa.struct(
    {"edits": pa.int32(), "term": pa.int32(), "strength": pa.float64()}
)
_TERM_HITS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "hits": pa.list_(_HIT_TYPE)}
)
_VOCABULARIES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "label": pa.int32(), "words": pa.list_(pa.utf8())}
)
_SCORES_SCHEMA = pa.schema({"doc_id": "int64", "score": "double"})


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its ``reliability`` (0 to 1) by edit distance and term, and the logistic weights."""

    terms: tuple[str, ...]
    reliability: np.ndarray
    weights: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    seed_terms: Sequence[str] = SEED_TERMS,
    sample_size: int = SAMPLE_SIZE,
    lexicon_size: int = LEXICON_SIZE,
) -> ToxicityModel:
    """Fit a model on the documents with a ``doc_id`` and ``label`` in ``labels``; 1 means toxic.

    Null ids and labels are ignored, and identical texts are deduplicated. Without toxic examples,
    the lexicon contains only the seed terms.

    Args:
        sample_size: maximum number of labelled documents to train on.
        lexicon_size: maximum number of terms to add to the seed terms.
    """
    sampled_labels = F.broadcast(
        sample_labels(labels.select("doc_id", "label"), sample_size)
    )
    labelled = select_id_and_text(docs).join(sampled_labels, "doc_id")
    deduplicated = labelled.groupBy("text").agg(F.min("doc_id"), F.max("label"))
    sample = materialise(deduplicated.toDF("text", "doc_id", "label"), "training-texts")
    label_by_id = dict(sample.groupBy("doc_id").agg(F.max("label")).collect())
    toxic_rate = (sum(label_by_id.values()) + 1) / (len(label_by_id) + 2)

    seeds = [term.lower() for term in seed_terms]
    terms = tuple(
        dict.fromkeys([*seeds, *_select_toxic_terms(sample, toxic_rate, lexicon_size)])
    )
    hits_table = map_batches(
        sample, lambda batch: _scan_batch(batch, terms), _TERM_HITS_SCHEMA
    ).toArrow()
    hits_table = hits_table.sort_by("doc_id")
    hits = _to_term_hits(hits_table)
    is_toxic = np.array(
        [label_by_id[doc_id] for doc_id in hits_table["doc_id"].to_pylist()], int
    )

    doc_counts = np.zeros((2, len(EDIT_LENGTH_THRESHOLDS) + 1, len(terms)))
    np.add.at(doc_counts, (is_toxic[hits.text], hits.edits, hits.term), 1)
    is_seed = np.isin(terms, seeds)

    # Fit the weights on leave-one-out reliabilities, which exclude each text's own label.
    hit_idx = np.arange(len(hits.term))
    loo_counts = doc_counts[:, :, hits.term]
    loo_counts[is_toxic[hits.text], hits.edits, hit_idx] -= 1
    loo_reliability = _estimate_reliability(loo_counts, is_seed[hits.term], toxic_rate)[
        hits.edits, hit_idx
    ]
    weights = fit_logistic(
        _build_features(hits, loo_reliability),
        is_toxic,
        _REGULARISATION_STRENGTH,
        _PRIOR_WEIGHTS,
    )
    return ToxicityModel(
        terms, _estimate_reliability(doc_counts, is_seed, toxic_rate), weights
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for every row, including duplicates and null ids.

    Null and empty texts get the same score as any text with no matching term.
    """

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        hits = _get_term_finder(model.terms).find(get_text_bytes(batch))
        features = _build_features(hits, model.reliability[hits.edits, hits.term])
        scores = sigmoid((features * model.weights).sum(axis=1))
        return pa.record_batch([batch["doc_id"], scores], schema=_SCORES_SCHEMA)

    return map_batches(select_id_and_text(docs), score_batch, _SCORES_SCHEMA)


def _select_toxic_terms(
    sample: DataFrame, toxic_rate: float, max_terms: int
) -> list[str]:
    """Return the words and stems most associated with toxic texts, by log-likelihood ratio.

    Each toxic text contributes only its top few terms. Otherwise, near-duplicates of a single text
    would fill the lexicon with its harmless rare words.
    """
    vocabularies = materialise(
        map_batches(sample, _extract_vocabularies, _VOCABULARIES_SCHEMA),
        "training-words",
    )
    doc_words = vocabularies.select("doc_id", "label", F.explode("words").alias("word"))
    toxic_count = F.sum("label")
    clean_count = F.sum(1 - F.col("label"))

    def compute_llr_term(doc_count: Column, expected_rate: float) -> Column:
        return F.zeroifnull(doc_count * F.log(doc_count / F.count("*") / expected_rate))

    word_stats = doc_words.groupBy("word").agg(
        (
            compute_llr_term(toxic_count, toxic_rate)
            + compute_llr_term(clean_count, 1 - toxic_rate)
        ).alias("surprise"),
        (toxic_count > F.greatest(clean_count, F.lit(1))).alias("is_mostly_toxic"),
    )
    sort_order = F.desc("surprise"), "word"
    top_terms_per_doc = (
        doc_words.filter("label = 1")
        .join(word_stats.filter("is_mostly_toxic"), "word")
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("doc_id").orderBy(*sort_order)),
        )
        .filter(F.col("place") <= _TERMS_PER_TEXT)
    )
    top_terms = (
        top_terms_per_doc.select("word", "surprise")
        .distinct()
        .orderBy(*sort_order)
        .limit(max_terms)
    )
    return [row.word for row in top_terms.collect()]


def _estimate_reliability(
    doc_counts: np.ndarray, is_seed: np.ndarray, toxic_rate: float
) -> np.ndarray:
    """Estimate the above-chance fraction of matching texts that are toxic, by edit distance and term."""
    by_distance = []
    reliability = is_seed.astype(float)
    for clean_count, toxic_count in zip(*doc_counts):
        excess = toxic_count - clean_count * toxic_rate / (1 - toxic_rate)
        prior_count = _PRIOR_TEXTS * _DECAY_PER_EDIT * reliability
        reliability = np.maximum(excess + prior_count, 0) / (
            toxic_count + clean_count + _PRIOR_TEXTS
        )
        by_distance.append(reliability)
    return np.array(by_distance)


def _build_features(hits: TermHits, reliability: np.ndarray) -> np.ndarray:
    evidence = np.bincount(hits.text, reliability * hits.strength, len(hits.n_words))
    evidence_per_100_words = 100 * evidence / (hits.n_words + _SMOOTHING_WORDS)
    return np.column_stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.log1p(evidence_per_100_words)]
    )


def _extract_vocabularies(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = [extract_candidate_terms(text) for text in get_text_bytes(batch)]
    return pa.record_batch(
        [batch["doc_id"], batch["label"], words], schema=_VOCABULARIES_SCHEMA
    )


@lru_cache(maxsize=1)
def _get_term_finder(terms: tuple[str, ...]) -> TermFinder:
    """Return a ``TermFinder`` for the terms, cached in the Python worker across tasks."""
    return TermFinder(terms)


def _scan_batch(batch: pa.RecordBatch, terms: tuple[str, ...]) -> pa.RecordBatch:
    """Return the ``TermHits`` of a batch as one row per text."""
    hits = _get_term_finder(terms).find(get_text_bytes(batch))
    hit_structs = pa.StructArray.from_arrays(
        [hits.edits, hits.term, hits.strength], _HIT_TYPE.names
    )
    hit_lists = pa.ListArray.from_arrays(
        np.searchsorted(hits.text, range(len(batch) + 1)), hit_structs
    )
    return pa.record_batch(
        [batch["doc_id"], hits.n_words, hit_lists], schema=_TERM_HITS_SCHEMA
    )


def _to_term_hits(hits_table: pa.Table) -> TermHits:
    hit_lists = hits_table["hits"].combine_chunks()
    columns = (
        hits_table["n_words"],
        hit_lists.value_parent_indices(),
        *hit_lists.flatten().flatten(),
    )
    return TermHits(*(column.to_numpy() for column in columns))
