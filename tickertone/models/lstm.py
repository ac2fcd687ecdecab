"""A single-layer LSTM with a tanh output, in NumPy (Hochreiter and Schmidhuber 1997).

MLlib has no recurrent layer, so tasks use this implementation for their mini-batches.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Network:
    """The LSTM architecture. Weights are passed as one flat vector to simplify averaging."""

    steps: int
    features: int
    units: int

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return the initial weight vector.

        Uses Glorot input weights, orthogonal recurrent weights, a forget gate bias of 1 and small
        output weights.
        """
        rng = np.random.default_rng(seed)
        units = self.units
        weights = np.zeros(
            (self.features + units + 1) * 4 * units + units + 1, np.float32
        )
        w_input, w_recurrent, bias, w_output, _ = self._parts(weights)
        limit = np.sqrt(6 / sum(w_input.shape))
        w_input[:] = rng.uniform(-limit, limit, w_input.shape)
        w_recurrent[:] = np.linalg.qr(rng.normal(size=(4 * units, units)))[0].T
        bias[units : 2 * units] = 1
        w_output[:] = rng.uniform(-0.1, 0.1, units)
        return weights

    def predict(self, weights: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Return one output per sample of ``x``, which has shape (samples, steps, features)."""
        return self._forward(weights, x, trace=None)[0]

    def gradient(self, weights: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean squared error using backpropagation through time."""
        trace, units = [], self.units
        output, last_hidden = self._forward(weights, x, trace)
        _, w_recurrent, _, w_output, _ = self._parts(weights)
        d_output = 2 * (output - y) * (1 - output**2) / len(y)
        d_hidden, d_cell = np.outer(d_output, w_output), 0
        d_gates = np.empty((len(y), self.steps, 4 * units), weights.dtype)
        for step in reversed(range(self.steps)):
            _, prev_cell, gates, candidate, cell_tanh = trace[step]
            input_gate = gates[:, :units]
            forget_gate = gates[:, units:-units]
            output_gate = gates[:, -units:]
            d_cell = d_cell + d_hidden * output_gate * (1 - cell_tanh**2)
            d_activations = np.hstack(
                [d_cell * candidate, d_cell * prev_cell, d_hidden * cell_tanh]
            )
            d_gates[:, step, :-units] = d_activations * gates * (1 - gates)
            d_gates[:, step, -units:] = d_cell * input_gate * (1 - candidate**2)
            d_hidden = d_gates[:, step] @ w_recurrent.T
            d_cell = d_cell * forget_gate
        d_gates = d_gates.reshape(-1, 4 * units)
        prev_hidden = np.stack([state[0] for state in trace], axis=1).reshape(-1, units)
        gradients = (
            x.reshape(-1, self.features).T @ d_gates,
            prev_hidden.T @ d_gates,
            d_gates.sum(axis=0),
            d_output @ last_hidden,
            d_output.sum(),
        )
        return np.concatenate([grad.ravel() for grad in gradients])

    def _forward(
        self, weights: np.ndarray, x: np.ndarray, trace: list | None
    ) -> tuple[np.ndarray, np.ndarray]:
        w_input, w_recurrent, bias, w_output, output_bias = self._parts(weights)
        units = self.units
        hidden = cell = np.zeros((len(x), units), weights.dtype)
        input_projection = (x.reshape(-1, self.features) @ w_input + bias).reshape(
            len(x), self.steps, -1
        )
        for step in range(self.steps):
            preactivation = input_projection[:, step] + hidden @ w_recurrent
            gates = 0.5 + 0.5 * np.tanh(0.5 * preactivation[:, :-units])
            candidate = np.tanh(preactivation[:, -units:])
            input_gate = gates[:, :units]
            forget_gate = gates[:, units:-units]
            output_gate = gates[:, -units:]
            new_cell = forget_gate * cell + input_gate * candidate
            cell_tanh = np.tanh(new_cell)
            if trace is not None:
                trace.append((hidden, cell, gates, candidate, cell_tanh))
            hidden, cell = output_gate * cell_tanh, new_cell
        return np.tanh(hidden @ w_output + output_bias), hidden

    def _parts(self, weights: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return views: input and recurrent weights, gate bias, output weights and output bias."""
        gate_params = weights[: -self.units - 1].reshape(-1, 4 * self.units)
        head = weights[-self.units - 1 :]
        return (
            gate_params[: self.features],
            gate_params[self.features : -1],
            gate_params[-1],
            head[:-1],
            head[-1:],
        )
