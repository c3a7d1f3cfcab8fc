"""Logistic regression on a bounded sample, fitted by coordinate descent."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

_MAX_SWEEPS = 100
_CONVERGENCE_TOLERANCE = 0.03
_NEW_FEATURES_PER_SWEEP = 32


@dataclass(frozen=True)
class Feature:
    """A sparse feature column, stored as the row indices and values of its non-zero entries."""

    rows: np.ndarray
    values: np.ndarray

    @classmethod
    def dense(cls, values: np.ndarray) -> "Feature":
        """Create a feature with a value for every example."""
        return cls(np.arange(len(values)), values)


@dataclass(frozen=True)
class LinearModel:
    """A linear model of the log odds, with a ``bias`` and one weight per feature."""

    bias: float
    weights: np.ndarray

    def probabilities(
        self, features: Sequence[Feature], num_examples: int
    ) -> np.ndarray:
        """Return the predicted probability for each example."""
        log_odds = np.full(num_examples, self.bias)
        for feature, weight in zip(features, self.weights, strict=True):
            log_odds[feature.rows] += weight * feature.values
        return _sigmoid(log_odds)


def fit_nonnegative_logistic(
    features: Sequence[Feature],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> LinearModel:
    """Fit a logistic regression with non-negative weights and an elastic-net ``penalty``.

    Each feature either supports the positive class or is ignored, so benign text can never
    outweigh a harmful word. ``sample_weights`` holds each example's frequency; 0 excludes it.

    Most weights stay zero, so each sweep updates only the active set and the few inactive features
    with the largest gradients.
    """
    bias = 0.0
    weights = np.zeros(len(features))
    log_odds = np.zeros(len(labels))
    inner_product_fn = _make_inner_product_fn(features)
    for _ in range(_MAX_SWEEPS):
        # A pseudocount of 0.5 per class keeps the bias finite when only one class is present.
        predicted = _sigmoid(log_odds)
        prior = _sigmoid(bias)
        gradient = sample_weights @ (labels - predicted) + 0.5 - prior
        max_step = _newton_step(
            gradient,
            sample_weights @ (predicted * (1 - predicted)) + prior * (1 - prior),
        )
        bias += max_step
        log_odds += max_step

        gradients = inner_product_fn(sample_weights * (labels - _sigmoid(log_odds)))
        candidates = np.flatnonzero((weights == 0) & (gradients > penalty))
        newly_active = candidates[np.argsort(-gradients[candidates], kind="stable")][
            :_NEW_FEATURES_PER_SWEEP
        ]
        for idx in (*np.flatnonzero(weights), *newly_active):
            feature = features[idx]
            rows = feature.rows
            weighted_values = sample_weights[feature.rows] * feature.values
            predicted = _sigmoid(log_odds[rows])
            gradient = weighted_values @ (labels[rows] - predicted) - penalty * (
                1 + weights[idx]
            )
            hessian = (weighted_values * feature.values) @ (
                predicted * (1 - predicted)
            ) + penalty
            step = max(_newton_step(gradient, hessian), -weights[idx])
            weights[idx] += step
            log_odds[rows] += step * feature.values
            max_step = max(max_step, step, key=abs)
        if abs(max_step) < _CONVERGENCE_TOLERANCE:
            break
    return LinearModel(float(bias), weights)


def _make_inner_product_fn(
    features: Sequence[Feature],
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that computes a per-example vector's inner product with every feature."""
    feature_indices = np.repeat(
        np.arange(len(features)), [len(feature.rows) for feature in features]
    )
    rows = np.concatenate([np.zeros(0, int), *(feature.rows for feature in features)])
    values = np.concatenate([np.zeros(0), *(feature.values for feature in features)])
    return lambda vector: np.bincount(
        feature_indices, vector[rows] * values, len(features)
    )


def _newton_step(gradient: float, hessian: float) -> float:
    """Return a Newton step, clipped to [-1, 1] to avoid overshooting where the loss is flat."""
    return gradient / max(hessian, abs(gradient), 1e-12)


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
