"""The scaled forward-backward algorithm for hidden Markov models (Rabiner, 1989).

Sequences are batched: time step t of all sequences is one matrix with a row per state.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np


class Chain(NamedTuple):
    """Probabilities or expected counts of initial states, transitions and emissions."""

    first: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    def as_matrix(self) -> np.ndarray:
        """Stack the three arrays column-wise into a matrix with one row per state."""
        return np.column_stack(self)

    @staticmethod
    def from_matrix(matrix: np.ndarray) -> "Chain":
        initial, transitions, emissions = np.split(matrix, [1, 1 + len(matrix)], axis=1)
        return Chain(initial.ravel(), transitions.copy(), emissions.copy())


def log_likelihoods(chain: Chain, sequences: Sequence[np.ndarray]) -> np.ndarray:
    """Return the log10 probability of each sequence, summed exactly over all state paths."""
    order, symbols, offsets = _interleave(sequences)
    log_probs = np.zeros(len(sequences))
    for _, _, scale in _forward(chain, symbols, offsets):
        log_probs[: len(scale)] += np.log10(scale)
    return log_probs[np.argsort(order)]


def expected_counts(chain: Chain, sequences: Sequence[np.ndarray]) -> Chain:
    """Compute the expected counts for the Baum-Welch E-step."""
    _, symbols, offsets = _interleave(sequences)
    steps = list(_forward(chain, symbols, offsets))
    transitions = np.zeros_like(chain.moves)
    posteriors = []
    weighted_backward = np.empty((len(transitions), 0))
    while steps:
        forward, emission_probs, scale = steps.pop()
        num_active = weighted_backward.shape[1]
        transitions += forward[:, :num_active] @ weighted_backward.T
        backward = chain.moves @ weighted_backward
        forward[:, :num_active] *= backward
        emission_probs[:, :num_active] *= backward
        weighted_backward = emission_probs / scale
        posteriors.append(forward)
    state_probs = np.concatenate(posteriors[::-1], axis=1)
    emissions = [
        np.bincount(symbols, weights, chain.emits.shape[1]) for weights in state_probs
    ]
    return Chain(
        posteriors[-1].sum(axis=1), transitions * chain.moves, np.array(emissions)
    )


def _forward(chain: Chain, symbols: np.ndarray, offsets: list[int]) -> Iterator[tuple]:
    """Yield each step's scaled forward probabilities, emission probabilities and scale factors."""
    predicted = chain.first[:, None]
    transitions_t = chain.moves.T.copy()
    for start, end in zip(offsets, offsets[1:]):
        emission_probs = chain.emits.take(symbols[start:end], axis=1)
        forward = predicted[:, : end - start] * emission_probs
        scale = forward.sum(axis=0)
        forward /= scale
        predicted = transitions_t @ forward
        yield forward, emission_probs, scale


def _interleave(
    sequences: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Pack sequences in time-major order, longest first, so the batch shrinks as sequences end."""
    lengths = np.fromiter(map(len, sequences), np.int64)
    order = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    offsets = np.concatenate([[0], np.cumsum(batch_sizes)])
    symbols = np.empty(offsets[-1], np.intp)
    for rank, index in enumerate(order):
        symbols[offsets[: lengths[index]] + rank] = sequences[index]
    return order, symbols, offsets.tolist()
