"""A bidirectional gated recurrent unit (GRU) network for byte-level classification."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from barcast.llm.arrays import from_binary, lengths_to_offsets, slice_by_weight

# Window size in bytes, for both training and inference.
WINDOW = 64
# Pads the last window of a text; this byte never occurs in valid UTF-8.
PADDING = 0xFF
_BYTE_VALUES = 256
_WINDOW_BATCH_SIZE = 768

# Adam hyperparameters; the learning rate decays to zero over the second half of training.
_LEARNING_RATE = 0.03
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99


def to_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as padded ``WINDOW``-byte rows, and each text's row count (at least 1)."""
    data, offsets = from_binary(texts, np.uint8)
    lengths = np.diff(offsets)
    n_windows = np.maximum(-(-lengths // WINDOW), 1)
    padded = np.insert(
        data, np.repeat(offsets[1:], n_windows * WINDOW - lengths), PADDING
    )
    return padded.reshape(-1, WINDOW), n_windows


class _Step(NamedTuple):
    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


class ByteGRU(NamedTuple):
    """Model weights. Gates are update, reset and candidate; directions are forward and backward."""

    inputs: np.ndarray  # shape: (gate, direction * byte, unit)
    recurrent: np.ndarray  # shape: (gate, direction, unit, unit)
    outputs: np.ndarray  # shape: (direction, class, unit)
    bias: np.ndarray  # shape: (class, 1)

    @classmethod
    def random(cls, units: int, n_classes: int, rng: np.random.Generator) -> "ByteGRU":
        shapes = [
            (3, 2 * _BYTE_VALUES, units),
            (3, 2, units, units),
            (2, n_classes, units),
        ]
        weights = [
            rng.normal(0, units**-0.5, shape).astype(np.float32) for shape in shapes
        ]
        # Bias the update gates towards closed so early gradients propagate across a whole window.
        weights[0][0] -= 1
        return cls(*weights, np.zeros((n_classes, 1), np.float32))

    def label_bytes(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape (position, class, window), with zeros for padding."""
        logits = [
            self.outputs @ step.after.mT
            for step in self._steps(_input_indices(windows))
        ]
        return self._probabilities(np.stack(logits), windows)

    def label_texts(self, texts: pa.Array) -> np.ndarray:
        """Return each text's class probabilities, mean-pooled over its bytes (zeros if empty)."""
        windows, n_windows = to_windows(texts)
        sums = [
            self.label_bytes(windows[batch]).sum(axis=0).T
            for batch in slice_by_weight(
                np.ones(len(windows), np.int64), _WINDOW_BATCH_SIZE
            )
        ]
        pooled = np.add.reduceat(
            np.concatenate(sums, dtype=np.float64), lengths_to_offsets(n_windows)[:-1]
        )
        return pooled / np.maximum(pooled.sum(axis=1, keepdims=True), 1e-9)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteGRU":
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        input_ids = _input_indices(windows)
        steps = list(self._steps(input_ids))
        states = np.stack([step.after for step in steps])
        is_text = windows.T != PADDING
        d_logits = self._probabilities(self.outputs @ states.mT, windows)
        d_logits[:, labels, np.arange(len(labels))] -= is_text
        d_logits /= max(is_text.sum(), 1)
        d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)

        d_states = d_direction_logits.mT @ self.outputs
        d_gates = np.empty((3, *states.shape), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_next = 0
        for t, step in reversed(list(enumerate(steps))):
            d_hidden = d_next + d_states[t]
            d_update = (
                d_hidden
                * (step.candidate - step.before)
                * step.update
                * (1 - step.update)
            )
            d_candidate = d_hidden * step.update * (1 - step.candidate**2)
            d_reset = d_candidate * step.recalled * step.reset * (1 - step.reset)
            d_gates[:, t] = d_update, d_reset, d_candidate
            d_hidden_proj = np.stack([d_update, d_reset, d_candidate * step.reset])
            d_recurrent += step.before.mT @ d_hidden_proj
            d_next = d_hidden * (1 - step.update) + (
                d_hidden_proj @ self.recurrent.mT
            ).sum(axis=0)

        d_inputs = np.zeros_like(self.inputs)
        for gate, unit in np.ndindex(3, d_inputs.shape[2]):
            d_unit = d_gates[gate, ..., unit].ravel()
            d_inputs[gate, :, unit] = np.bincount(
                input_ids.ravel(), d_unit, 2 * _BYTE_VALUES
            )
        d_bias = d_logits.sum(axis=(0, 2))[:, None]
        return ByteGRU(
            d_inputs, d_recurrent, (d_direction_logits @ states).sum(axis=0), d_bias
        )

    def _steps(self, input_ids: np.ndarray) -> Iterator[_Step]:
        state = np.zeros(
            (*input_ids.shape[1:], self.inputs.shape[2]), self.inputs.dtype
        )
        for step_ids in input_ids:
            input_proj = self.inputs.take(step_ids, axis=1, mode="clip")
            hidden_proj = state @ self.recurrent
            gates, candidate = input_proj[:2], input_proj[2]
            gates += hidden_proj[:2]
            update, reset = _logistic(gates)
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            prev_state = state
            state = state + update * (candidate - state)
            yield _Step(prev_state, update, reset, hidden_proj[2], candidate, state)

    def _probabilities(
        self, direction_logits: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        scores = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= (windows.T != PADDING)[:, None] / scores.sum(axis=1, keepdims=True)
        return scores


def _input_indices(windows: np.ndarray) -> np.ndarray:
    """Return indices into the input weights, with shape (step, direction, window)."""
    forward = np.ascontiguousarray(windows.T).astype(np.intp)
    return np.stack([forward, forward[::-1] + _BYTE_VALUES], axis=1)


def _logistic(values: np.ndarray) -> np.ndarray:
    """Apply the sigmoid in place, using tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
    return values


def train(
    texts: pa.Array,
    labels: np.ndarray,
    units: int,
    steps: int,
    seed: int,
    batch_size: int = 64,
) -> ByteGRU:
    """Train a model with Adam on random windows of randomly sampled texts; labels start at 0."""
    rng = np.random.default_rng(seed)
    windows, n_windows = to_windows(texts)
    window_offsets = lengths_to_offsets(n_windows)
    model = ByteGRU.random(units, labels.max() + 1, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step in range(1, steps + 1):
        text_indices = rng.integers(len(labels), size=batch_size)
        batch = windows[
            window_offsets[text_indices] + rng.integers(n_windows[text_indices])
        ]
        bias_correction = (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MEAN_DECAY**step)
        step_size = (
            _LEARNING_RATE * bias_correction * min(1, 2 * (1 - step / (steps + 1)))
        )
        gradients = model.gradients(batch, labels[text_indices])
        for weights, gradient, m, v in zip(
            model, gradients, first_moments, second_moments
        ):
            m += (1 - _MEAN_DECAY) * (gradient - m)
            v += (1 - _SQUARE_DECAY) * (gradient**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return model
