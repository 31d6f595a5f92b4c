"""A binary linear-chain conditional random field, vectorised across sequences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tagrhythm.llm.learning import minimise, sigmoid

# Long sequences are processed by parallel sweeps that start this many positions apart.
_SWEEP_SPACING = 1024


def _forward_messages(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute the forward message, in log odds, into each position of each sequence.

    Sweeps that start mid-sequence begin with a guess. The preceding sweep overwrites their messages until
    the values agree, so the result is exact and a long sequence takes few more iterations than a short one.
    """
    is_boundary = np.zeros(len(emissions) + 1, bool)
    messages = np.full(len(emissions), np.nan)
    is_boundary[offsets] = True
    positions = np.union1d(
        np.flatnonzero(is_boundary[:-1]), np.arange(0, len(emissions), _SWEEP_SPACING)
    )
    messages[positions] = 0
    while len(positions := positions[~is_boundary[positions + 1]]):
        belief = emissions[positions] + messages[positions]
        positions = positions + 1
        to_zero, to_one = np.logaddexp(
            transitions[0, :, None], transitions[1, :, None] + belief
        )
        changed = messages[positions] != to_one - to_zero
        messages[positions], positions = to_one - to_zero, positions[changed]
    return messages


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF where ``features @ weights`` scores label 1 and ``transitions[a, b]`` scores label ``b`` after ``a``."""

    weights: np.ndarray
    transitions: np.ndarray

    def _forward_backward(
        self, emissions: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        backward = _forward_messages(
            emissions[::-1], self.transitions.T, len(emissions) - offsets
        )[::-1]
        return _forward_messages(emissions, self.transitions, offsets), backward

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 per row of ``features``. Sequence ``i`` starts at row ``offsets[i]``."""
        return self.marginals_given(features @ self.weights, offsets)

    def marginals_given(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return marginals from precomputed ``features @ weights``, for features too large to fit in memory."""
        forward, backward = self._forward_backward(emissions, offsets)
        return sigmoid(emissions + forward + backward)

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        penalty: float = 1.0,
    ) -> LinearChainCRF:
        """Maximise the conditional log-likelihood of ``labels``, with L2 regularisation of strength ``penalty``."""
        non_starts = np.setdiff1d(np.arange(len(labels)), offsets)
        last_positions = np.unique(offsets)[1:] - 1
        pair_counts = np.bincount(
            2 * labels[non_starts - 1] + labels[non_starts], minlength=4
        )

        def unpack(parameters: np.ndarray) -> LinearChainCRF:
            return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            model = unpack(parameters)
            emissions = features @ model.weights
            forward, backward = model._forward_backward(emissions, offsets)
            left = (emissions + forward)[non_starts - 1]
            right = (emissions + backward)[non_starts]
            to_zero = np.logaddexp(
                model.transitions[0, 0], model.transitions[1, 0] + left
            )
            log_partition = (
                to_zero.sum()
                + np.logaddexp(0, (emissions + forward)[last_positions]).sum()
            )
            pair_scores = (
                np.stack([np.zeros(len(non_starts)), right, left, left + right])
                + parameters[-4:, None]
            )
            pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
            errors = sigmoid(emissions + forward + backward) - labels
            gradient = np.append(
                errors @ features,
                (pair_scores / pair_scores.sum(axis=0)).sum(axis=1) - pair_counts,
            )
            loss = log_partition - emissions @ labels - parameters[-4:] @ pair_counts
            return (
                loss + penalty * parameters @ parameters,
                gradient + 2 * penalty * parameters,
            )

        return unpack(
            minimise(objective, np.zeros(features.shape[1] + 4), tolerance=1e-4)
        )
