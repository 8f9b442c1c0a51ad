"""A linear-chain conditional random field over sequences of small integer symbols.

Based on Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001). The features at each
position are the surrounding symbol n-grams. A batch has one column per sequence and is padded with
symbol 0, which always has state 0.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from halfstar.llm.training import minimize_with_adam

# Inclusive start and end offsets of each n-gram feature, relative to the current position.
FEATURE_WINDOWS = ((0, 0), (-1, 0), (0, 1), (-2, 0), (-1, 1), (0, 2), (-3, 0), (0, 3))
CONTEXT_RADIUS = 3
SLOT_BITS = 22
GOLDEN_RATIO_HASH = np.uint32(0x9E3779B1)
BATCH_SIZE = 96
L2_PENALTY = 1e-4


@dataclass(frozen=True)
class ConditionalRandomField:
    """Linear-chain CRF with hashed features.

    Row n + 1 of ``weights`` holds the state scores for the feature in ``slots[n]``. Row 0 is all
    zeros and is used for unseen features.
    """

    slots: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @cached_property
    def _rows(self) -> np.ndarray:
        rows = np.zeros(1 << SLOT_BITS, np.int32)
        rows[self.slots] = np.arange(1, len(self.slots) + 1)
        return rows

    def emissions(self, symbols: np.ndarray) -> np.ndarray:
        """Return emission scores with shape (n_positions, n_sequences, n_states)."""
        scores = np.zeros((*symbols.shape, len(self.transitions)), self.weights.dtype)
        for slots in _feature_slots(symbols):
            scores += self.weights.take(self._rows.take(slots), axis=0)
        scores[symbols == 0, 1:] = -np.inf
        return scores

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """Return the most likely states for each sequence using batched Viterbi decoding."""
        trellis = np.ascontiguousarray(self.emissions(symbols).transpose(0, 2, 1))
        transition_scores = self.transitions[:, :, None]
        for previous, current in zip(trellis, trellis[1:]):
            current += (previous[:, None, :] + transition_scores).max(axis=0)
        states = np.empty(symbols.shape, np.intp)
        states[-1] = trellis[-1].argmax(axis=0)
        for pos in reversed(range(len(trellis) - 1)):
            states[pos] = (trellis[pos].T + self.transitions.T[states[pos + 1]]).argmax(
                axis=1
            )
        return states

    def gradients(self, symbols: np.ndarray, states: np.ndarray) -> list[np.ndarray]:
        """Return the weight and transition gradients of the mean negative log-likelihood."""
        scores = self.emissions(symbols).astype(np.float64)
        exp_emissions = np.exp(scores - scores.max(axis=2, keepdims=True))
        exp_transitions = np.exp(self.transitions.astype(np.float64))
        forward = _normalise(exp_emissions)
        backward = np.ones_like(exp_emissions)
        for pos in range(1, len(exp_emissions)):
            forward[pos] = _normalise(
                forward[pos - 1] @ exp_transitions * exp_emissions[pos]
            )
            backward[-pos - 1] = _normalise(
                (backward[-pos] * exp_emissions[-pos]) @ exp_transitions.T
            )

        n_states = len(exp_transitions)
        left_msgs = forward[:-1]
        right_msgs = (exp_emissions * backward)[1:]
        right_msgs /= (left_msgs @ exp_transitions * right_msgs).sum(
            axis=2, keepdims=True
        )
        transition_grad = (left_msgs.transpose(0, 2, 1) @ right_msgs).sum(
            axis=0
        ) * exp_transitions
        np.subtract.at(transition_grad, (states[:-1], states[1:]), 1)

        mask = symbols != 0
        errors = _normalise((forward * backward)[mask]) - np.eye(n_states)[states[mask]]
        rows = np.concatenate(
            [self._rows[slots[mask]] for slots in _feature_slots(symbols)]
        )
        unique_rows, inverse = np.unique(rows, return_inverse=True)
        state_grads = [
            np.bincount(inverse, np.tile(e, len(FEATURE_WINDOWS)), len(unique_rows))
            for e in errors.T
        ]
        weight_grad = np.zeros_like(self.weights)
        weight_grad[unique_rows] = np.column_stack(state_grads) / symbols.shape[1]
        return [weight_grad, transition_grad / symbols.shape[1]]


def fit_crf(
    symbols: list[np.ndarray],
    states: list[np.ndarray],
    n_states: int,
    n_steps: int,
    seed: int,
) -> ConditionalRandomField:
    """Fit a CRF by maximising the L2-regularised likelihood. Symbols must be from 1 to 255."""
    rng = np.random.default_rng(seed)
    padding = np.zeros(CONTEXT_RADIUS, np.uint8)
    all_symbols = np.concatenate(
        [padding, *(part for seq in symbols for part in (seq, padding))]
    )
    slots = np.unique(
        [hashes[all_symbols != 0] for hashes in _feature_slots(all_symbols[:, None])]
    )
    model = ConditionalRandomField(
        slots,
        np.zeros((len(slots) + 1, n_states), np.float32),
        np.zeros((n_states, n_states), np.float32),
    )

    def compute_gradients() -> list[np.ndarray]:
        batch_indices = rng.integers(len(symbols), size=BATCH_SIZE)
        weight_grad, transition_grad = model.gradients(
            _pad_batch([symbols[i] for i in batch_indices]),
            _pad_batch([states[i] for i in batch_indices]),
        )
        return [weight_grad + L2_PENALTY * model.weights, transition_grad]

    minimize_with_adam(
        [model.weights, model.transitions],
        compute_gradients,
        n_steps if symbols else 0,
        rate=0.1,
    )
    # Return a new instance so the large cached ``_rows`` lookup is not serialized to executors.
    return ConditionalRandomField(slots, model.weights, model.transitions)


def _pad_batch(sequences: Sequence[np.ndarray]) -> np.ndarray:
    batch = np.zeros((max(map(len, sequences)) + 2, len(sequences)), np.uint8)
    for column, sequence in zip(batch.T, sequences):
        column[1 : len(sequence) + 1] = sequence
    return batch


def _feature_slots(symbols: np.ndarray) -> Iterator[np.ndarray]:
    padded = np.zeros((len(symbols) + 2 * CONTEXT_RADIUS, symbols.shape[1]), np.uint32)
    padded[CONTEXT_RADIUS:-CONTEXT_RADIUS] = symbols
    for window_id, (first, last) in enumerate(FEATURE_WINDOWS, 1):
        hashes = np.full(symbols.shape, window_id << 8, np.uint32)
        for start in range(CONTEXT_RADIUS + first, CONTEXT_RADIUS + last + 1):
            hashes += padded[start : start + len(symbols)]
            hashes *= GOLDEN_RATIO_HASH
        yield hashes >> (32 - SLOT_BITS)


def _normalise(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)
