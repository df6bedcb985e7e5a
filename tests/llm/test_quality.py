"""Tests for the quality classifier and its positive-unlabelled (PU) learning routines."""

import numpy as np
import pytest

from tests.llm.support import load_texts
from tests.support import assert_rows_equal, run_sql
from webgloss.llm import learning, quality, queries
from webgloss.llm.corpus import read_table
from webgloss.llm.text_statistics import text_statistics


@pytest.fixture(scope="module")
def model(spark, corpus):
    features_df = quality.compute_text_statistics(
        read_table(spark, corpus, "documents")
    )
    return quality.fit_quality_model(
        features_df, queries.trusted_documents(spark, corpus)
    )


def test_estimates_class_prior(model, corpus):
    ((true_prior,),) = run_sql(corpus, "SELECT avg(quality) FROM labels")[1]
    assert true_prior - 0.12 < model.prior <= true_prior


def test_edge_case_rows_and_conflicting_columns(cluttered, model, corpus):
    sql = "SELECT text FROM documents NATURAL JOIN labels WHERE quality = 1 AND n_chars > 900"
    (good_text,), *_ = run_sql(corpus, sql + " ORDER BY doc_id")[1]
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "BUY!!! " * 500_000),
        (5, good_text),
        (5, good_text),
    ]
    docs = cluttered([*rows, (None, good_text)])
    scores = quality.score_quality(
        quality.compute_text_statistics(docs), model
    ).collect()
    actual = [
        (doc_id, score if doc_id in (1, 2, 3) else score > 0.3)
        for doc_id, score in scores
    ]
    blank_scores = [(1, 0.0), (2, 0.0), (3, 0.0)]
    assert_rows_equal(
        actual, [*blank_scores, (4, False), (5, True), (5, True), (None, True)]
    )
    filtered_docs = quality.drop_low_quality(docs, model)
    assert filtered_docs.columns == docs.columns
    assert_rows_equal(
        filtered_docs, [row for row in docs.collect() if row[1] == good_text]
    )


@pytest.mark.parametrize("texts", [[], [None, "any words"]])
def test_keeps_all_non_empty_texts_without_trusted_documents(documents, texts):
    docs = documents(texts)
    model = quality.fit_quality_model(
        quality.compute_text_statistics(docs), docs.filter("false")
    )
    assert [
        row.text for row in quality.drop_low_quality(docs, model).collect()
    ] == texts[1:]


def test_statistics_use_full_text_and_are_batch_independent(tiny):
    texts = [
        b"",
        b"end",
        b"end end",
        *(text.encode() for text in load_texts(tiny).values()),
    ]
    batch_stats = text_statistics(texts)
    assert np.array_equal(
        batch_stats, np.vstack([text_statistics([text]) for text in texts])
    )
    assert not np.array_equal(text_statistics([texts[-1] + b"###"])[0], batch_stats[-1])


def test_pu_learning_separates_gaussian_mixture():
    rng = np.random.default_rng(1)

    def sample_features(count, mean):
        return np.column_stack([np.ones(count), rng.normal(mean, size=(count, 2))])

    positives = sample_features(500, 2)
    unlabelled = np.vstack([sample_features(1200, 2), sample_features(800, -2)])
    thresholds = np.quantile(positives[:, 1], np.linspace(0, 0.9, 50))
    tail_fractions = [
        (rows[:, 1] >= thresholds[:, None]).mean(axis=1)
        for rows in (positives, unlabelled)
    ]
    prior = learning.estimate_best_bin_prior(*tail_fractions, len(positives))
    assert prior == pytest.approx(0.6, abs=0.05)
    weights = learning.fit_positive_unlabelled(
        positives, unlabelled, prior, penalty=1e-3
    )
    assert np.mean((unlabelled @ weights > 0) == (np.arange(2000) < 1200)) > 0.97


def test_risk_stays_non_negative_when_overfitting_positives():
    features = np.eye(20)
    overfit_weights = np.repeat([9.0, -9.0], 10)
    risk, gradient = learning.non_negative_risk(
        overfit_weights, features[:10], features[10:], prior=0.5
    )
    assert risk >= 0 and np.all(
        np.abs(overfit_weights - gradient) <= np.abs(overfit_weights)
    )
