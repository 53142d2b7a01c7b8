"""Positive-unlabelled (PU) learning of a linear classifier with the non-negative risk estimator.

Based on Kiryo, Niu, du Plessis and Sugiyama, Positive-Unlabeled Learning with Non-Negative Risk
Estimator, 2017. With no labelled negatives, the negative risk cannot be measured directly. It is
estimated as the loss on the unlabelled examples minus the contribution of positives, weighted by
the class prior. The estimate is clamped at zero, since a flexible model would drive it negative.
"""

from dataclasses import dataclass

import numpy as np

_STEPS = 400
_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class SparseExamples:
    """Binary features of `count` examples in COO format: example `rows[i]` has feature `columns[i]`."""

    rows: np.ndarray
    columns: np.ndarray
    count: int

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the margin of each example. The last weight is the bias."""
        return np.bincount(self.rows, weights[self.columns], self.count) + weights[-1]

    def mean_loss(self, weights: np.ndarray, label: int) -> tuple[float, np.ndarray]:
        """Return the mean logistic loss and its gradient, using `label` (1 or -1) for all examples."""
        negated_margins = -label * self.margins(weights)
        margin_gradients = -label * sigmoid(negated_margins) / self.count
        gradient = np.bincount(
            self.columns, margin_gradients[self.rows], len(weights) - 1
        )
        return np.logaddexp(0, negated_margins).mean(), np.append(
            gradient, margin_gradients.sum()
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert margins to probabilities without overflow."""
    return (1 + np.tanh(margins / 2)) / 2


def risk_and_gradient(
    weights: np.ndarray,
    positive: SparseExamples,
    unlabelled: SparseExamples,
    prior: float,
) -> tuple[float, np.ndarray]:
    """Return the non-negative risk and the update gradient, given the positive class `prior`.

    If the estimated negative risk is below zero, return only its negated gradient, so that the
    next descent step increases it.
    """
    pos_loss, pos_gradient = positive.mean_loss(weights, 1)
    unlabelled_loss, unlabelled_gradient = unlabelled.mean_loss(weights, -1)
    pos_as_neg_loss, pos_as_neg_gradient = positive.mean_loss(weights, -1)
    if unlabelled_loss < prior * pos_as_neg_loss:
        return prior * pos_loss, prior * pos_as_neg_gradient - unlabelled_gradient
    return (
        prior * (pos_loss - pos_as_neg_loss) + unlabelled_loss,
        prior * (pos_gradient - pos_as_neg_gradient) + unlabelled_gradient,
    )


def fit_weights(
    positive: SparseExamples,
    unlabelled: SparseExamples,
    n_features: int,
    prior: float,
    l2_penalty: float,
) -> np.ndarray:
    """Fit non-negative weights with Adam and L2 regularization. The last element is the bias.

    No feature can lower a score, so padding a positive example cannot evade detection.
    """
    weights = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    moment1 = np.zeros_like(weights)
    moment2 = np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        _, gradient = risk_and_gradient(weights, positive, unlabelled, prior)
        gradient[:-1] += l2_penalty * weights[:-1]
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        weights -= _LEARNING_RATE * min(1, 2 - 2 * step / _STEPS) * direction
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights
