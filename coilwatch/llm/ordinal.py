"""Cumulative-link (proportional odds) regression on sparse features, following McCullagh (1980).

All grades share one weight per feature. For a row with score s, P(grade > k) = sigmoid(s - cutpoint_k). The cutpoints
increase with k, so the predicted probabilities are always consistent with the grade order.
"""

import logging
from typing import NamedTuple

import numpy as np

log = logging.getLogger(__name__)

MAX_ITERATIONS = 2000
TOLERANCE = 1e-4


class SparseRows(NamedTuple):
    """A sparse matrix with `size` rows, in coordinate (COO) format."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.size)


def exceedance_probabilities(scores: np.ndarray, cutpoints: np.ndarray) -> np.ndarray:
    """Return P(grade > k) for each score and cutpoint k."""
    return 0.5 + 0.5 * np.tanh((scores[:, None] - cutpoints) / 2)


def fit_ordinal(
    features: SparseRows, grades: np.ndarray, l1: np.ndarray, l2: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and the cutpoints by penalised maximum likelihood. Every grade from 0 up must occur.

    `l1` and `l2` are per-feature penalties. The optimiser is Rprop (Riedmiller and Braun 1993), which uses gradient
    signs and per-parameter step sizes, so rare and common features need no scaling. Gaps between cutpoints are
    optimised in log space to keep them ordered. Logs a warning if the fit does not converge within MAX_ITERATIONS.
    """
    num_features = len(l1)
    max_grade = int(grades.max(initial=0))
    if max_grade == 0:
        return np.zeros(num_features), np.empty(0)
    params = np.zeros(num_features + max_grade)
    step_sizes = np.full_like(params, 0.1)
    prev_signs = np.zeros_like(params)
    for _ in range(MAX_ITERATIONS):
        weights = params[:num_features]
        gaps = np.append(params[num_features], np.exp(params[num_features + 1 :]))
        score_grad, cutpoint_grad = _loss_gradients(
            features.times(weights), np.cumsum(gaps), grades
        )
        weight_grad = (
            np.bincount(
                features.columns,
                features.values * score_grad[features.rows],
                num_features,
            )
            + l1
            + l2 * weights
        )
        weight_grad[(weights == 0) & (weight_grad > 0)] = 0
        signs = np.sign(
            np.concatenate([weight_grad, np.cumsum(cutpoint_grad[::-1])[::-1]])
        )

        sign_changed = signs * prev_signs < 0
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_changed, signs * prev_signs > 0], [0.5, 1.2], 1.0),
            1.0,
        )
        if step_sizes[signs != 0].max(initial=0) < TOLERANCE:
            break
        prev_signs = np.where(sign_changed, 0, signs)
        params = params - prev_signs * step_sizes
        params[:num_features] = np.maximum(params[:num_features], 0)
    else:
        log.warning(
            "The ordinal fit has not converged after %d iterations", MAX_ITERATIONS
        )
    return weights, np.cumsum(gaps)


def _loss_gradients(
    scores: np.ndarray, cutpoints: np.ndarray, grades: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to the scores and the cutpoints."""
    exceedance = np.pad(
        exceedance_probabilities(scores, cutpoints),
        ((0, 0), (1, 1)),
        constant_values=((0, 0), (1, 0)),
    )
    p_at_least, p_above = (
        exceedance[np.arange(len(grades)), grades + shift] for shift in (0, 1)
    )
    # This term acts as a barrier that keeps the two cutpoints around an intermediate grade apart.
    barrier = np.pad(1 / np.expm1(np.minimum(np.diff(cutpoints), 50)), 1)[grades]
    lower_cutpoint_grad = np.bincount(grades, 1 - p_at_least + barrier)[1:]
    upper_cutpoint_grad = np.bincount(grades, -p_above - barrier)[:-1]
    return p_at_least + p_above - 1, lower_cutpoint_grad + upper_cutpoint_grad
