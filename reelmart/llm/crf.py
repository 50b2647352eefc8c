"""Forward-backward inference for a linear-chain conditional random field with binary tags.

A tag sequence's score is the sum of ``scores[i]`` over positive tokens, plus ``transition`` for
each adjacent pair of positive tokens. With two tags, this is as expressive as a full transition
matrix. Sequences are concatenated, and the ``starts`` mask marks the first token of each.
"""

import numpy as np

_MAX_SCORE = 30.0


def marginals(
    scores: np.ndarray, starts: np.ndarray, transition: float
) -> tuple[np.ndarray, float]:
    """Return per-token positive probabilities and the expected count of adjacent positive pairs."""
    if not len(scores):
        return np.empty(0), 0.0
    emission = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    coupling = np.where(starts, 1.0, np.exp(transition))
    forward = _forward_filter_odds(emission, coupling)
    backward = _forward_filter_odds(emission[::-1], np.append(1.0, coupling[:0:-1]))[
        ::-1
    ]
    odds = forward * backward / emission
    pair_weights = forward[:-1] * backward[1:] * coupling[1:]
    pair_marginals = pair_weights / (1 + forward[:-1] + backward[1:] + pair_weights)
    return odds / (1 + odds), float(pair_marginals[~starts[1:]].sum())


def _forward_filter_odds(emission: np.ndarray, coupling: np.ndarray) -> np.ndarray:
    """Compute the odds that each token is positive, given the tokens up to and including it."""
    transfer_matrices = np.ones((2, 2, len(emission)))
    transfer_matrices[0, 1], transfer_matrices[1, 1] = emission, emission * coupling
    return _prefix_products(transfer_matrices)[0, 1]


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute cumulative matrix products along the last axis, each up to a scale factor.

    Uses a parallel prefix scan: multiply adjacent pairs, then recurse on the half-length sequence.
    This needs only O(log n) vectorized operations.
    """
    count = matrices.shape[-1]
    if count < 2:
        return matrices
    products = np.empty_like(matrices)
    pairs = _prefix_products(
        _multiply_normalized(matrices[..., :-1:2], matrices[..., 1::2])
    )
    products[..., 0], products[..., 1::2] = matrices[..., 0], pairs
    products[..., 2::2] = _multiply_normalized(
        pairs[..., : (count - 1) // 2], matrices[..., 2::2]
    )
    return products


def _multiply_normalized(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = left[:, :1] * right[:1]
    product += left[:, 1:] * right[1:]
    return product / product[0, 0]
