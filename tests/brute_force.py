"""NumPy reference implementations of the evaluation metrics and ridge regression."""

from __future__ import annotations

import numpy as np


def pairwise_auc(labeled_scores):
    """Compute ROC AUC from (label, score) tuples by comparing every positive-negative pair."""
    positive_scores = [score for label, score in labeled_scores if label == 1]
    negative_scores = np.array([score for label, score in labeled_scores if label == 0])
    u_statistic = sum(
        (score > negative_scores).sum() + (score == negative_scores).sum() / 2
        for score in positive_scores
    )
    return u_statistic / (len(positive_scores) * len(negative_scores))


def r_squared(pairs):
    """Compute R squared from (actual, predicted) pairs."""
    actual, predicted = np.array(pairs, dtype=float).T
    return 1 - ((actual - predicted) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()


def closed_form_ridge(features, target, penalty):
    """Fit ridge regression and return the intercept, weights and feature scaling function."""
    mean = features.mean(axis=0)
    std = np.where(np.ptp(features, axis=0), features.std(axis=0), 1)
    z = (features - mean) / std
    weights = np.linalg.solve(z.T @ z + penalty * np.eye(z.shape[1]), z.T @ target)
    return target.mean(), weights, lambda new_features: (new_features - mean) / std
