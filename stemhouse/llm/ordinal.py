"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

P(grade > k) = sigmoid(score - threshold k), where the score comes from a single weight vector
shared by all of the ordered thresholds.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from stemhouse.session import register_module_by_value

register_module_by_value(__name__)

TRAINING_STEPS = 400
INITIAL_LEARNING_RATE = 0.3
MIN_THRESHOLD_GAP = 1e-3


class SparseRows(NamedTuple):
    """A sparse matrix of `count` rows in coordinate (COO) format. Duplicate entries are summed."""

    count: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.count)


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        grades: np.ndarray,
        features: int,
        top_grade: int,
        penalty: float,
    ) -> Self:
        """Fit grades 0 to `top_grade` by maximum likelihood, with an L1 `penalty` on weights.

        Uses projected Adam to keep the thresholds ordered and the weights non-negative. A feature
        can only increase the score, and most weights end at exactly zero.
        """
        # Parameter layout: weights, first threshold, then gaps between consecutive thresholds.
        parameters = np.r_[np.zeros(features), np.ones(top_grade)]
        lower_bounds = np.r_[
            np.zeros(features), -np.inf, np.full(top_grade - 1, MIN_THRESHOLD_GAP)
        ]
        moment1 = moment2 = np.zeros_like(parameters)
        for step in range(1, TRAINING_STEPS + 1):
            model = cls(parameters[:features], np.cumsum(parameters[features:]))
            weight_grad, threshold_grad = model.gradients(rows, grades)
            gradient = np.r_[
                weight_grad + penalty, np.cumsum(threshold_grad[::-1])[::-1]
            ]
            moment1 = 0.9 * moment1 + 0.1 * gradient
            moment2 = 0.99 * moment2 + 0.01 * gradient**2
            direction = (
                moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-9)
            )
            learning_rate = INITIAL_LEARNING_RATE * (1 - step / TRAINING_STEPS)
            parameters = np.maximum(
                parameters - learning_rate * direction, lower_bounds
            )
        return model

    def exceedance(self, rows: SparseRows) -> np.ndarray:
        """Return P(grade > k) for each row and k. Each row sums to its expected grade."""
        return _sigmoid(rows.dot(self.weights)[:, None] - self.thresholds)

    def gradients(
        self, rows: SparseRows, grades: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradients with respect to weights and thresholds."""
        scores = rows.dot(self.weights)
        cutpoints = np.r_[-np.inf, self.thresholds, np.inf]
        lower = cutpoints[grades]
        upper = cutpoints[grades + 1]
        p_below = _sigmoid(lower - scores)
        p_above = _sigmoid(scores - upper)
        gap_term = 1 / np.expm1(upper - lower)
        score_grad = (p_above - p_below)[rows.row]
        cutpoint_grad = np.bincount(grades, p_below + gap_term, len(cutpoints))
        cutpoint_grad -= np.bincount(grades + 1, p_above + gap_term, len(cutpoints))
        return (
            np.bincount(rows.column, rows.value * score_grad, len(self.weights)),
            cutpoint_grad[1:-1],
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
