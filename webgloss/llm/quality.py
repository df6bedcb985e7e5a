"""A positive-unlabelled (PU) quality classifier trained on trusted documents and web text.

Positive examples are easy to obtain, but there is no representative set of low-quality pages. The
unlabelled corpus is therefore used as the negative class, corrected for its estimated fraction of
high-quality documents; see :mod:`webgloss.llm.learning`. The features measure how far a text's
statistics deviate from those of the trusted documents.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webgloss.llm import learning
from webgloss.llm.batches import map_batches, get_text_bytes
from webgloss.llm.corpus import (
    deterministic_sample,
    select_id_and_text,
    sample_labels,
    with_safe_column_names,
)
from webgloss.llm.text_statistics import NUM_STATISTICS, text_statistics
from webgloss.session import materialise

THRESHOLD = 0.3
SAMPLE_SIZE = 20_000

_MIN_TRUSTED_DOCS = 10
_MIN_SPREAD = 0.005
# A statistic is treated as an outlier beyond this many standard deviations.
_TYPICAL_DEVIATION = 2
# In texts of about this many words or fewer, much of a deviation is sampling noise.
_SHORT_TEXT_WORDS = 20
_PRIOR_THRESHOLDS = 200
# Overestimating the prior forces false positives, whereas underestimating it only lowers confidence
# in the true positives, so the estimate is discounted slightly.
_PRIOR_DISCOUNT = 0.95
_STATISTICS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "statistics": pa.list_(pa.float32())}
)
_SCORES_SCHEMA = pa.schema({"doc_id": "int64", "score": "double"})


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over deviations of text statistics from the trusted mean (``centre``).

    Attributes:
        prior: the estimated fraction of high-quality documents in the corpus.
    """

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray | None = None
    prior: float = 1.0

    def features(self, statistics: np.ndarray) -> np.ndarray:
        word_counts = np.expm1(statistics[:, :1].astype(float))
        shrinkage = np.sqrt(word_counts / (word_counts + _SHORT_TEXT_WORDS))
        deviations = shrinkage * (statistics - self.centre) / self.spread
        excess = np.maximum(
            np.hstack([deviations, -deviations]) - _TYPICAL_DEVIATION, 0
        )
        return np.column_stack([np.ones(len(statistics)), np.log1p(excess)])

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Return each text's probability of high quality. Without weights, any text with words scores 1."""
        has_words = (statistics[:, 0] > 0).astype(float)
        if self.weights is None:
            return has_words
        return has_words * learning.sigmoid(
            (self.features(statistics) * self.weights).sum(axis=1)
        )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Materialise each row's ``doc_id`` and full-text ``statistics``, treating null text as empty."""

    def compute_batch_statistics(batch: pa.RecordBatch) -> pa.RecordBatch:
        statistics = list(text_statistics(get_text_bytes(batch)))
        return pa.record_batch([batch["doc_id"], statistics], schema=_STATISTICS_SCHEMA)

    return materialise(
        map_batches(
            select_id_and_text(docs), compute_batch_statistics, _STATISTICS_SCHEMA
        ),
        "text-statistics",
    )


def fit_quality_model(
    doc_stats: DataFrame,
    trusted_ids: DataFrame,
    *,
    sample_size: int = SAMPLE_SIZE,
    prior: float | None = None,
) -> QualityModel:
    """Fit a model on the output of ``compute_text_statistics`` and a set of trusted ``doc_id`` values.

    Null, duplicate and unmatched trusted ids are ignored. With fewer than ten trusted texts there
    is too little training data, and the model accepts every text that has at least one word.

    Args:
        sample_size: the maximum number of rows to train on from each of the trusted and unlabelled sets.
        prior: the fraction of high-quality documents; estimated over the whole corpus by default.
    """
    sampled_labels = sample_labels(
        trusted_ids.select("doc_id", F.lit(1).alias("label")), sample_size
    )
    non_empty_stats = doc_stats.filter(F.col("statistics")[0] > 0)
    positives = _sample_statistics(
        non_empty_stats.join(F.broadcast(sampled_labels), "doc_id", "left_semi"),
        sample_size,
    )
    if len(positives) < _MIN_TRUSTED_DOCS:
        return QualityModel(np.zeros(NUM_STATISTICS), np.ones(NUM_STATISTICS))
    unlabelled = _sample_statistics(non_empty_stats, sample_size)
    model = QualityModel(
        positives.mean(axis=0), np.maximum(positives.std(axis=0), _MIN_SPREAD)
    )
    if prior is None:
        prior = _PRIOR_DISCOUNT * _estimate_prior(
            non_empty_stats, model, positives, unlabelled
        )
    # Cap the weights at 0 so that deviating from the trusted documents never raises a score.
    feature_matrices = model.features(positives), model.features(unlabelled)
    weights = learning.fit_positive_unlabelled(
        *feature_matrices, prior, 1 / len(positives), max_weight=0
    )
    return replace(model, weights=weights, prior=prior)


def score_quality(doc_stats: DataFrame, model: QualityModel) -> DataFrame:
    """Compute a ``score`` from 0 to 1 for each row of statistics. Texts without words score 0."""

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = model.scores(_to_feature_matrix(batch["statistics"]))
        return pa.record_batch([batch["doc_id"], scores], schema=_SCORES_SCHEMA)

    return map_batches(doc_stats, score_batch, _SCORES_SCHEMA)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged and without a shuffle."""

    def filter_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(
            model.scores(text_statistics(get_text_bytes(batch))) >= threshold
        )

    renamed_docs = with_safe_column_names(docs)
    return map_batches(renamed_docs, filter_batch, renamed_docs.schema).toDF(
        *docs.columns
    )


def _estimate_prior(
    doc_stats: DataFrame,
    model: QualityModel,
    positives: np.ndarray,
    unlabelled: np.ndarray,
) -> float:
    """Estimate the class prior: train on half the positives, then compare corpus and holdout scores."""
    train_positives = positives[0::2]
    holdout_positives = positives[1::2]
    features = model.features(np.vstack([train_positives, unlabelled]))
    is_positive = np.arange(len(features)) < len(train_positives)
    ranker = replace(
        model, weights=learning.fit_logistic(features, is_positive, penalty=1)
    )

    holdout_scores = ranker.scores(holdout_positives)
    quantiles = np.linspace(0, 0.9, _PRIOR_THRESHOLDS)
    thresholds = np.unique(np.quantile(holdout_scores, quantiles, method="lower"))
    score_bin = F.size(
        F.filter(F.lit(thresholds), lambda threshold: F.col("score") >= threshold)
    )
    histogram = np.zeros(len(thresholds) + 1)
    for bin_index, count in (
        score_quality(doc_stats, ranker).groupBy(score_bin).count().collect()
    ):
        histogram[bin_index] = count
    corpus_pass_rates = 1 - np.cumsum(histogram)[:-1] / histogram.sum()
    holdout_pass_rates = (holdout_scores >= thresholds[:, None]).mean(axis=1)
    return learning.estimate_best_bin_prior(
        holdout_pass_rates, corpus_pass_rates, len(holdout_positives)
    )


def _sample_statistics(doc_stats: DataFrame, size: int) -> np.ndarray:
    sample = deterministic_sample(doc_stats, size, "statistics").select("statistics")
    return np.array([row[0] for row in sample.collect()]).reshape(-1, NUM_STATISTICS)


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, NUM_STATISTICS)
