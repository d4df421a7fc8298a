"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Computation is vectorized across chains: step ``t`` processes item ``t`` of every chain that has one.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np


@dataclass(frozen=True)
class ChainBatch:
    """A batch of concatenated chains, delimited by the offsets in ``bounds``.

    ``joints`` holds the type of the transition into each item from the previous one.
    """

    features: np.ndarray
    joints: np.ndarray
    bounds: np.ndarray

    @cached_property
    def steps(self) -> list[np.ndarray]:
        """Item indices for each time step across all chains, starting from the second item."""
        lengths = np.diff(self.bounds)
        starts = self.bounds[np.argsort(-lengths)]
        n_active = len(lengths) - np.cumsum(np.bincount(lengths))
        return [starts[: n_active[step]] + step for step in range(1, len(n_active) - 1)]


def _softmax(scores: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=axis, keepdims=True))
    return weights / weights.sum(axis=axis, keepdims=True)


@dataclass(frozen=True)
class ChainCrf:
    """CRF weights: emissions by (feature, label), transitions by (type, previous label, label)."""

    emissions: np.ndarray
    transitions: np.ndarray

    def decode(self, chains: ChainBatch) -> np.ndarray:
        """Return the most probable label sequence of each chain using the Viterbi algorithm."""
        best_scores = chains.features @ self.emissions
        backpointers = np.zeros(best_scores.shape, np.int64)
        for indices in chains.steps:
            path_scores = (
                best_scores[indices - 1, :, None]
                + self.transitions[chains.joints[indices]]
            )
            backpointers[indices] = path_scores.argmax(axis=1)
            best_scores[indices] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for indices in reversed(chains.steps):
            labels[indices - 1] = backpointers[indices, labels[indices]]
        return labels

    def marginals(self, chains: ChainBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return per-item label marginals and expected transition counts using forward-backward."""
        scores = chains.features @ self.emissions
        log_potentials = self.transitions[chains.joints] + scores[:, None, :]
        forward = scores.copy()
        backward = np.zeros_like(scores)
        for indices in chains.steps:
            forward[indices] = np.logaddexp.reduce(
                forward[indices - 1, :, None] + log_potentials[indices], 1
            )
        for indices in reversed(chains.steps):
            backward[indices - 1] = np.logaddexp.reduce(
                log_potentials[indices] + backward[indices, None, :], 2
            )
        indices = np.concatenate([np.empty(0, np.int64), *chains.steps])
        pair_scores = (
            forward[indices - 1, :, None]
            + log_potentials[indices]
            + backward[indices, None, :]
        )
        one_hot_types = np.eye(len(self.transitions))[chains.joints[indices]]
        return _softmax(forward + backward, 1), np.tensordot(
            one_hot_types, _softmax(pair_scores, (1, 2)), (0, 0)
        )

    @classmethod
    def fit(
        cls,
        chains: ChainBatch,
        labels: np.ndarray,
        n_labels: int,
        n_transition_types: int,
        l2_penalty: float = 0.1,
        n_steps: int = 150,
    ) -> Self:
        """Maximize the L2-regularized conditional log-likelihood using full-batch Adam."""
        observed = np.eye(n_labels)[labels]
        observed_transitions = np.zeros((n_transition_types, n_labels, n_labels))
        for indices in chains.steps:
            np.add.at(
                observed_transitions,
                (chains.joints[indices], labels[indices - 1], labels[indices]),
                1,
            )

        weights = [
            np.zeros((chains.features.shape[1], n_labels)),
            np.zeros_like(observed_transitions),
        ]
        first_moments, second_moments = (
            [np.zeros_like(param) for param in weights] for _ in range(2)
        )
        for step in range(1, n_steps + 1):
            expected, expected_transitions = cls(*weights).marginals(chains)
            gradients = (
                chains.features.T @ (expected - observed),
                expected_transitions - observed_transitions,
            )
            learning_rate = (
                0.3
                * np.sqrt(1 - 0.9**step)
                / (1 - 0.8**step)
                * (1 - step / (n_steps + 1))
            )
            for param, gradient, first_moment, second_moment in zip(
                weights, gradients, first_moments, second_moments
            ):
                gradient += l2_penalty * param
                first_moment += 0.2 * (gradient - first_moment)
                second_moment += 0.1 * (gradient**2 - second_moment)
                param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
        return cls(*weights)
