"""Forward and backward passes of a single-layer LSTM with a linear head, on (days, features, items) arrays.

Items are the last axis, so each gate is contiguous in memory. All weights are stored in one flat
vector, so tasks can average them without knowing their shapes.
"""

from dataclasses import dataclass

import numpy as np

from quotekeep.session import register_pickle_by_value

register_pickle_by_value(__name__)

LstmState = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Lstm:
    """An LSTM defined by its input and hidden sizes. Computations use the dtype of the input array."""

    inputs: int
    hidden: int

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return random gate weights and zero head weights, so the untrained network predicts no change."""
        fan_in = self.inputs + self.hidden + 1
        gate_weights = np.random.default_rng(seed).normal(
            0, fan_in**-0.5, fan_in * 4 * self.hidden
        )
        return np.concatenate([gate_weights, np.zeros(self.hidden)])

    def initial_state(self, batch_size: int) -> LstmState:
        """Return zero-initialized hidden and cell states."""
        return np.zeros((self.hidden, batch_size), np.float32), np.zeros(
            (self.hidden, batch_size), np.float32
        )

    def run(
        self,
        weights: np.ndarray,
        inputs: np.ndarray,
        state: LstmState,
        cache: list | None = None,
    ) -> tuple[np.ndarray, LstmState]:
        """Run the forward pass and return predictions of shape (days, items) and the final state."""
        gate_weights, head_weights = self._split(weights.astype(inputs.dtype))
        hidden, cell = state
        predictions = np.empty_like(inputs[:, 0])
        bias_input = np.ones((1, inputs.shape[2]), inputs.dtype)
        for step, features in enumerate(inputs):
            step_input = np.concatenate([features, hidden, bias_input])
            activations = 0.5 + 0.5 * np.tanh(gate_weights.T @ step_input)
            input_gate, forget_gate, output_gate, candidate = activations.reshape(
                4, self.hidden, -1
            )
            prev_cell = cell
            cell = forget_gate * cell + input_gate * (2 * candidate - 1)
            tanh_cell = np.tanh(cell)
            hidden = output_gate * tanh_cell
            predictions[step] = head_weights @ hidden
            if cache is not None:
                cache.append((step_input, activations, prev_cell, tanh_cell))
        return predictions, (hidden, cell)

    def gradient(
        self,
        weights: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        mask: np.ndarray,
        state: LstmState,
    ) -> tuple[np.ndarray, LstmState]:
        """Return the gradient of half the mean squared error where ``mask`` is true, and the final state."""
        weights, cache = weights.astype(inputs.dtype), []
        predictions, state = self.run(weights, inputs, state, cache)
        errors = (predictions - targets) * mask / max(int(mask.sum()), 1)

        gradient = np.zeros_like(weights)
        (gate_weights, head_weights), (d_gate_weights, d_head_weights) = self._split(
            weights
        ), self._split(gradient)
        d_hidden, d_cell = self.initial_state(inputs.shape[2])
        for error, (step_input, activations, prev_cell, tanh_cell) in zip(
            errors[::-1], cache[::-1]
        ):
            input_gate, forget_gate, output_gate, candidate = activations.reshape(
                4, self.hidden, -1
            )
            d_head_weights += (output_gate * tanh_cell) @ error
            d_hidden = d_hidden + head_weights[:, None] * error
            d_cell = d_cell + d_hidden * output_gate * (1 - tanh_cell**2)
            d_activations = np.concatenate(
                [
                    d_cell * (2 * candidate - 1),
                    d_cell * prev_cell,
                    d_hidden * tanh_cell,
                    d_cell * input_gate * 2,
                ]
            )
            d_preactivations = d_activations * 2 * activations * (1 - activations)
            d_gate_weights += step_input @ d_preactivations.T
            d_hidden = gate_weights[self.inputs : -1] @ d_preactivations
            d_cell = d_cell * forget_gate
        return gradient, state

    def _split(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            weights[: -self.hidden].reshape(-1, 4 * self.hidden),
            weights[-self.hidden :],
        )
