"""Fit small linear models on a bounded sample. Column 0 of each feature matrix is the intercept."""

from __future__ import annotations

import numpy as np

_NUM_ITERATIONS = 400
_LEARNING_RATE = 0.1


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    prior_mean: np.ndarray | None = None,
) -> np.ndarray:
    """Fit logistic regression by Newton's method, L2-regularised towards ``prior_mean`` or 0."""
    prior_mean = np.zeros(features.shape[1]) if prior_mean is None else prior_mean

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = np.sum(np.logaddexp(0, logits) - labels * logits)
        return log_loss + penalty / 2 * np.sum((weights - prior_mean) ** 2)

    weights = prior_mean
    for _ in range(30):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + penalty * (weights - prior_mean)
        hessian = (features.T * probs * (1 - probs)) @ features + penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def non_negative_risk(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative positive-unlabelled (nnPU) logistic risk and the gradient to descend.

    The negative-class risk is estimated as the risk on the unlabelled rows minus the positives'
    contribution. An estimate below 0 indicates overfitting. It is then clipped to 0, and its
    negated gradient is returned to push it back up (Kiryo et al., "Positive-Unlabeled Learning with
    Non-Negative Risk Estimator", 2017).
    """
    positive_logits = positives @ weights
    unlabelled_logits = unlabelled @ weights
    positive_risk = prior * np.logaddexp(0, -positive_logits).mean()
    negative_risk = (
        np.logaddexp(0, unlabelled_logits).mean()
        - prior * np.logaddexp(0, positive_logits).mean()
    )
    negative_gradient = sigmoid(unlabelled_logits) @ unlabelled / len(unlabelled)
    negative_gradient -= prior * sigmoid(positive_logits) @ positives / len(positives)
    if negative_risk < 0:
        return positive_risk, -negative_gradient
    positive_gradient = -prior * sigmoid(-positive_logits) @ positives / len(positives)
    return positive_risk + negative_risk, positive_gradient + negative_gradient


def fit_positive_unlabelled(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    penalty: float,
    max_weight: float = np.inf,
) -> np.ndarray:
    """Minimise the L2-regularised ``non_negative_risk`` with Adam and return the best weights seen.

    ``max_weight`` is an upper bound on all weights except the intercept.
    """
    weights, first_moment, second_moment = np.zeros((3, positives.shape[1]))
    best_risk, best_weights = np.inf, weights
    for step in range(1, _NUM_ITERATIONS + 1):
        risk, gradient = non_negative_risk(weights, positives, unlabelled, prior)
        risk = risk + penalty / 2 * weights @ weights
        gradient = gradient + penalty * weights
        if risk < best_risk:
            best_risk, best_weights = risk, weights
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        weights = (
            weights
            - _LEARNING_RATE
            * (1 - step / _NUM_ITERATIONS)
            * first_moment
            / (1 - 0.9**step)
            / scale
        )
        weights[1:] = np.minimum(weights[1:], max_weight)
    return best_weights


def estimate_best_bin_prior(
    positive_pass_rates: np.ndarray, corpus_pass_rates: np.ndarray, num_positives: int
) -> float:
    """Estimate the class prior from the per-threshold pass rates of the positives and the corpus.

    At a threshold that only positives pass, the ratio of the two rates equals the prior. Elsewhere
    it overestimates, so the threshold with the lowest upper confidence bound is used (Garg et al.,
    "Mixture Proportion Estimation and PU Learning: A Modern Approach", 2021).
    """
    upper_bounds = (
        corpus_pass_rates + 1 / np.sqrt(num_positives)
    ) / positive_pass_rates
    best_index = np.argmin(upper_bounds)
    return float(
        min(corpus_pass_rates[best_index] / positive_pass_rates[best_index], 1)
    )
