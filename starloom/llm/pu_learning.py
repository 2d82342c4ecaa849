"""Positive-unlabelled (PU) learning of a linear classifier with the non-negative risk estimator.

Unlabelled data contains both classes, so the risk on negatives is estimated as the risk on the
unlabelled data minus the class prior times the risk on positives. A flexible model can drive that
estimate below zero by overfitting the positives, so it is clamped at zero (Kiryo, Niu, du Plessis
and Sugiyama, "Positive-unlabeled learning with non-negative risk estimator", 2017):

    risk = prior · loss(P as 1) + max(0, loss(U as 0) - prior · loss(P as 0))
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in COO format: the row, column and value of each nonzero entry."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed(self) -> "SparseRows":
        """Return the transpose of the matrix."""
        return SparseRows(self.shape[::-1], self.columns, self.rows, self.values)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def non_negative_risk(
    margins: np.ndarray, is_positive: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the estimated risk and its gradient with respect to the margins.

    Rows where ``is_positive`` is false are unlabelled. Uses the sigmoid loss, which is bounded and
    therefore robust to a few mislabelled positives.
    """
    positive_weights = prior * is_positive / max(is_positive.sum(), 1)
    negative_weights = ~is_positive / max((~is_positive).sum(), 1) - positive_weights
    scores = sigmoid(margins)
    negative_risk = negative_weights @ scores
    gradient = (
        ((negative_risk > 0) * negative_weights - positive_weights)
        * scores
        * (1 - scores)
    )
    return positive_weights @ (1 - scores) + max(negative_risk, 0), gradient


def fit_non_negative_pu(
    features: SparseRows,
    is_positive: np.ndarray,
    prior: float,
    *,
    l2: float = 1e-4,
    steps: int = 300,
    learning_rate: float = 0.2,
) -> tuple[np.ndarray, float]:
    """Fit a logistic model and return its weights and bias.

    ``prior`` is the fraction of positives in the unlabelled data. Weights are constrained to be
    non-negative, so features can only add evidence for the positive class, and a row without
    features scores at most the prior. Training uses full-batch Adam and is deterministic.
    """
    features_t = features.transposed()
    prior_log_odds = np.log(prior / (1 - prior))
    parameters = np.append(np.ones(features.shape[1]), prior_log_odds)
    weights, bias = parameters[:-1], parameters[-1:]
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, steps + 1):
        _, margin_gradient = non_negative_risk(
            features.times(weights) + bias, is_positive, prior
        )
        gradient = np.append(
            features_t.times(margin_gradient) + l2 * weights, margin_gradient.sum()
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        parameters -= learning_rate * (1 - step / steps) * direction
        weights.clip(min=0, out=weights)
        bias.clip(max=prior_log_odds, out=bias)
    return weights, float(bias[0])
