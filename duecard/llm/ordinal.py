"""Cumulative-link ordinal regression (McCullagh, "Regression Models for Ordinal Data", 1980) on sparse features.

    P(rank > k) = sigmoid(features . weights - thresholds[k])

All ranks share one weight vector and differ only in their thresholds, which are constrained to be increasing.
"""

from typing import NamedTuple

import numpy as np

from duecard.llm.fitting import Adam

_MIN_THRESHOLD_GAP = 1e-3

# L2 term of the elastic-net penalty. It spreads weight across co-occurring features.
_L2_PENALTY = 0.5


class SparseMatrix(NamedTuple):
    """A sparse matrix with `height` rows, stored in coordinate (COO) format."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(rank > k), with one row per score and one column per threshold."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_ordinal(
    features: SparseMatrix,
    width: int,
    ranks: np.ndarray,
    importance: np.ndarray,
    penalty: float,
    steps: int = 600,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit `width` weights and the thresholds by maximum likelihood with an elastic-net `penalty`.

    `ranks` are zero-based and `importance` holds sample weights. Fitted weights are non-negative, so many are zero.
    """
    weights = np.zeros(width)
    # The first threshold, followed by the gaps between consecutive thresholds.
    gaps = np.ones(ranks.max(initial=0))
    optimizer = Adam([weights, gaps], 0.25, steps)
    for _ in range(steps):
        scores = features.times(weights)
        edges = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
        # P(rank) = sigmoid(score - lower) * sigmoid(upper - score) * (1 - exp(lower - upper)).
        lower, upper = edges[ranks], edges[ranks + 1]
        gap_term = 1 / np.expm1(upper - lower)
        grad_lower = importance * (_sigmoid(lower - scores) + gap_term)
        grad_upper = -importance * (_sigmoid(scores - upper) + gap_term)
        grad_edges = np.bincount(ranks, grad_lower, len(edges)) + np.bincount(
            ranks + 1, grad_upper, len(edges)
        )
        grad_weights = np.bincount(
            features.columns,
            -(grad_lower + grad_upper)[features.rows] * features.values,
            width,
        )
        optimizer.step(
            [
                grad_weights + penalty * (1 + _L2_PENALTY * weights),
                np.cumsum(grad_edges[-2:0:-1])[::-1],
            ]
        )
        np.maximum(weights, 0, out=weights)
        np.maximum(gaps[1:], _MIN_THRESHOLD_GAP, out=gaps[1:])
    return weights, np.cumsum(gaps)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
