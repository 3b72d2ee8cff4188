"""A linear-chain conditional random field with inside/outside tags (Lafferty et al., ICML 2001).

A tag sequence's score is the sum of its inside tokens' feature weights, plus ``coupling`` for each adjacent pair of
inside tokens. With two tags this is the only transition weight needed; the bias absorbs the rest of the matrix.
Sequences are concatenated for batch processing, with ``is_start`` marking the first token of each.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

FEATURE_BITS = 22
_MAX_LOG_ODDS = 30


class LinearChainCRF(NamedTuple):
    weights: np.ndarray
    bias: float
    coupling: float


def compute_marginals(
    model: LinearChainCRF, features: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward to get the probability that each token is inside, and that both it and the next are.

    ``features`` has one row per feature template and one column per token.
    """
    log_odds = sum(map(model.weights.take, features), np.float64(model.bias))
    odds = np.exp(np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    prev_transition = np.where(is_start, 1.0, np.exp(model.coupling))
    next_transition = np.roll(prev_transition, -1)
    forward = _compute_forward_messages(odds, prev_transition)
    backward = _compute_forward_messages(odds[::-1], next_transition[::-1])[::-1]
    marginals = forward * odds * backward
    next_odds = next_transition * np.roll(odds * backward, -1)
    marginals /= 1 + marginals
    return marginals, marginals * next_odds / (1 + next_odds) * ~np.roll(is_start, -1)


def fit_crf(
    features: np.ndarray,
    is_start: np.ndarray,
    tags: np.ndarray,
    l2_penalty: float,
    num_iterations: int,
) -> LinearChainCRF:
    """Maximize the likelihood of ``tags`` under a Gaussian prior using resilient propagation (Rprop).

    Updates use only the sign of the gradient, so rare and frequent features are learned equally fast.
    """
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    if not tags.any():
        return LinearChainCRF(weights, -_MAX_LOG_ODDS, 0.0)
    # By convention, only features seen on an inside token get a weight. The rest share the last weight, fixed at 0.
    supported = np.unique(features[:, tags])
    feature_index = np.full(len(weights), len(supported), np.int32)
    feature_index[supported] = np.arange(len(supported))
    features, pair_count = feature_index[features], np.count_nonzero(
        tags[1:] & tags[:-1] & ~is_start[1:]
    )

    params = np.append(np.zeros(len(supported) + 1), [np.log(tags.mean()), 0])
    step_sizes = np.full(len(params), 0.5)
    prev_signs = np.zeros(len(params))
    for _ in range(num_iterations):
        marginals, pair_marginals = compute_marginals(
            LinearChainCRF(params[:-2], *params[-2:]), features, is_start
        )
        residuals = tags - marginals
        gradients = (
            sum(np.bincount(row, residuals, len(supported) + 1) for row in features)[
                :-1
            ]
            - l2_penalty * params[:-3]
        )
        signs = np.sign(
            [
                *gradients,
                0,
                residuals.sum(),
                pair_count - pair_marginals.sum() - l2_penalty * params[-1],
            ]
        )
        sign_agreement = signs * prev_signs
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1),
            2,
        )
        prev_signs = np.where(sign_agreement < 0, 0, signs)
        params += step_sizes * prev_signs
    weights[supported] = params[:-3]
    return LinearChainCRF(weights, *params[-2:].tolist())


def _compute_forward_messages(
    odds: np.ndarray, prev_transition: np.ndarray
) -> np.ndarray:
    """Compute the factor by which the preceding tokens scale each token's odds of being inside."""
    prev_odds = np.roll(odds, 1)
    ones = np.ones(len(odds))
    return _solve_recurrence(prev_transition * prev_odds, ones, prev_odds)


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve x[t] = (a[t] * x[t - 1] + b[t]) / (c[t] * x[t - 1] + 1) for all t, with initial value 1.

    Two steps compose into one of the same form, so the problem is halved recursively instead of looping over tokens.
    """
    if len(a) <= 1:
        return (a + b) / (c + 1)
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    values = np.empty(len(a))
    values[odd] = _solve_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    prev_values = np.append(1.0, values[1:-1:2])
    values[::2] = (a[::2] * prev_values + b[::2]) / (c[::2] * prev_values + 1)
    return values
