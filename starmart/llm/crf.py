"""Batched inference for a linear-chain conditional random field (CRF)."""

from typing import NamedTuple

import numpy as np

from starmart.llm.batches import ranges


class Posterior(NamedTuple):
    """Per-position label marginals and expected label transition counts."""

    marginals: np.ndarray
    transitions: np.ndarray


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> Posterior:
    """Compute the exact posterior from stacked emission `scores`, one row per sequence position.

    `transitions[a, b]` is the score of label `b` following `a`. Rows are packed in time-major
    order, longest sequence first, so that one matrix product advances all active sequences.
    """
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    starts = (np.cumsum(lengths) - lengths)[np.argsort(-lengths, kind="stable")]
    packed_idx = starts[ranges(0 * batch_sizes, batch_sizes)] + np.repeat(
        np.arange(len(batch_sizes)), batch_sizes
    )
    offsets = np.cumsum(batch_sizes) - batch_sizes
    steps = np.column_stack([offsets[:-1], offsets[1:], batch_sizes[1:]])

    exp_transitions = np.exp(transitions - transitions.max())
    potentials = np.exp(scores - scores.max(axis=1, keepdims=True))[packed_idx]
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    for prev, curr, count in map(np.ndarray.tolist, steps):
        forward[curr : curr + count] *= _normalise_rows(
            forward[prev : prev + count] @ exp_transitions
        )
    for prev, curr, count in map(np.ndarray.tolist, steps[::-1]):
        message = backward[curr : curr + count] * potentials[curr : curr + count]
        backward[prev : prev + count] = _normalise_rows(message @ exp_transitions.T)

    marginals = np.empty_like(potentials)
    marginals[packed_idx] = _normalise_rows(forward * backward)
    left = forward[ranges(offsets[:-1], batch_sizes[1:])]
    right = (backward * potentials)[len(packed_idx) - len(left) :]
    right /= (left @ exp_transitions * right).sum(axis=1, keepdims=True)
    return Posterior(marginals, exp_transitions * (left.T @ right))


def _normalise_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)
