"""A bidirectional GRU for per-byte classification (based on Cho et al., 2014).

Each time step is vectorized over both directions and a batch of windows. Gates and candidate states
use the softsign activation ``x / (1 + |x|)``, which is four times faster than ``tanh`` in NumPy.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np

from panelcast.llm.arrays import find_run_offsets

# Right-padding symbol. Its input weights are fixed at zero, so the reverse direction reaches a
# window's last byte with a hidden state that is still zero.
PAD = 256
N_SYMBOLS = 257

LEARNING_RATE = 0.03


class _StepState(NamedTuple):
    """One time step in both directions. ``gates`` stacks update gate, reset gate and candidate."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    after: np.ndarray


def _softsign_inplace(values: np.ndarray) -> None:
    scale = np.abs(values)
    scale += 1
    values /= scale


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights, with shape (step, direction, window)."""
    symbols = windows.T.astype(np.intp, order="C")
    return np.stack((symbols, symbols[::-1] + N_SYMBOLS), axis=1)


class ByteGru(NamedTuple):
    """GRU weights. Input windows are the rows of a byte matrix, right-padded with ``PAD``.

    Shapes: ``inputs`` is (gate, direction * symbol, unit), ``recurrent`` is (gate, direction, unit,
    unit), ``readout`` is (direction, label, unit) and ``bias`` is (label, 1).
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, n_units: int, n_labels: int, rng: np.random.Generator) -> Self:
        """Initialize small random weights, biasing update gates low for long-range memory."""
        inputs = rng.normal(0, 0.3, (3, 2 * N_SYMBOLS, n_units))
        inputs[0] -= 2
        inputs[:, PAD::N_SYMBOLS] = 0
        recurrent = rng.normal(0, n_units**-0.5, (3, 2, n_units, n_units))
        readout = rng.normal(0, n_units**-0.5, (2, n_labels, n_units))
        params = inputs, recurrent, readout, np.zeros((n_labels, 1))
        return cls(*(param.astype(np.float32) for param in params))

    def _steps(self, symbols: np.ndarray) -> Iterator[_StepState]:
        state = np.zeros((*symbols.shape[1:], self.inputs.shape[-1]), self.inputs.dtype)
        for step_symbols in symbols:
            gates = self.inputs.take(step_symbols, axis=1)
            hidden_proj = state @ self.recurrent
            update_reset, candidate = gates[:2], gates[2]
            update_reset += hidden_proj[:2]
            _softsign_inplace(update_reset)
            update_reset += 1
            update_reset *= 0.5
            candidate += update_reset[1] * hidden_proj[2]
            _softsign_inplace(candidate)
            next_state = candidate - state
            next_state *= update_reset[0]
            next_state += state
            yield _StepState(state, gates, hidden_proj[2], next_state)
            state = next_state

    def _label(self, steps: Iterable[_StepState]) -> np.ndarray:
        scores = np.stack([self.readout @ step.after.mT for step in steps])
        logits = scores[:, 0] + scores[::-1, 1]
        logits += self.bias
        logits -= logits.max(axis=1, keepdims=True)
        probs = np.exp(logits, out=logits)
        probs /= probs.sum(axis=1, keepdims=True)
        return probs

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape (position, label, window); zero at padding."""
        return (
            self._label(self._steps(_bidirectional_indices(windows)))
            * (windows.T != PAD)[:, None]
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Self:
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        symbols = _bidirectional_indices(windows)
        is_byte = windows.T != PAD
        steps = list(self._steps(symbols))
        grad_logits = self._label(steps)
        grad_logits[:, labels, np.arange(len(labels))] -= 1
        grad_logits *= is_byte[:, None] / is_byte.sum()
        grad_scores = np.stack((grad_logits, grad_logits[::-1]), axis=1)

        # Derivatives of each step's new state with respect to its three gate pre-activations.
        prev_states, gates, hidden_proj, next_states = map(np.stack, zip(*steps))
        update, reset, candidate = gates.swapaxes(0, 1)
        d_candidate = update * (1 - np.abs(candidate)) ** 2
        d_update = (candidate - prev_states) * 2 * np.minimum(update, 1 - update) ** 2
        d_reset = d_candidate * hidden_proj * 2 * np.minimum(reset, 1 - reset) ** 2
        d_inputs = np.stack((d_update, d_reset, d_candidate))
        d_hidden_proj = np.stack((d_update, d_reset, d_candidate * reset))

        grad_states = grad_scores.mT @ self.readout
        for step in range(len(steps) - 1, 0, -1):
            grad_via_gates = (
                d_hidden_proj[:, step] * grad_states[step]
            ) @ self.recurrent.mT
            grad_states[step - 1] += (1 - update[step]) * grad_states[
                step
            ] + grad_via_gates.sum(axis=0)

        order = np.argsort(symbols, axis=None, kind="stable")
        run_starts = find_run_offsets(symbols.ravel()[order])[:-1]
        grad_per_byte = (d_inputs * grad_states).reshape(3, symbols.size, -1)
        grad_inputs = np.zeros_like(self.inputs)
        grad_inputs[:, symbols.ravel()[order[run_starts]]] = np.add.reduceat(
            grad_per_byte[:, order], run_starts, 1
        )
        grad_inputs[:, PAD::N_SYMBOLS] = 0
        return ByteGru(
            grad_inputs,
            (prev_states.mT @ (d_hidden_proj * grad_states)).sum(axis=1),
            (grad_scores @ next_states).sum(axis=0),
            grad_logits.sum(axis=(0, 2))[:, None],
        )

    @classmethod
    def fit(
        cls,
        windows: np.ndarray,
        labels: np.ndarray,
        n_units: int,
        n_updates: int,
        batch_size: int,
        seed: int,
    ) -> Self:
        """Train with Adam. Each window has one zero-based label that applies to all of its bytes.

        Batches use class-balanced sampling so that rare labels are not ignored.
        """
        rng = np.random.default_rng(seed)
        label_counts = np.bincount(labels)
        model = cls.untrained(n_units, len(label_counts), rng)
        sample_probs = 1 / (label_counts[labels] * len(label_counts))
        first_moments, second_moments = (
            [np.zeros_like(param) for param in model] for _ in range(2)
        )
        batches = rng.choice(len(labels), (n_updates, batch_size), p=sample_probs)
        for step, batch in enumerate(batches, start=1):
            gradients = model.gradients(windows[batch], labels[batch])
            bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            step_size = LEARNING_RATE * bias_correction * (1 - step / (n_updates + 1))
            for param, gradient, m, v in zip(
                model, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                param -= step_size * m / (np.sqrt(v) + 1e-6)
        return model
