"""A bidirectional GRU (Cho et al. 2014) that classifies every byte of a window.

Windows are the columns of a matrix of byte values, padded with ``PADDING``. Both directions are
computed in the same array operations, so hidden states have the axes (direction, window, unit).
Padding has no input weights and the gates have no bias, so a zero state stays zero over padding
and the backward direction effectively starts at a window's last real byte.

The activation is ISRU, ``x / sqrt(1 + x * x)`` (Carlile et al. 2017). It has the range and shape
of the usual tanh, which takes three times as long in NumPy on ARM processors.
"""

import numpy as np

from tickertone.llm.fitting import Weights

PADDING = 256

_N_SYMBOLS, _N_GATES, _N_DIRECTIONS = 257, 3, 2


def initial_weights(n_units: int, n_labels: int, rng: np.random.Generator) -> Weights:
    shapes_and_scales = {
        "inputs": ((_N_GATES, _N_DIRECTIONS, PADDING, n_units), 0.2),
        "recurrent": ((_N_GATES, _N_DIRECTIONS, n_units, n_units), n_units**-0.5),
        "outputs": ((_N_DIRECTIONS, n_labels, n_units), n_units**-0.5),
        "bias": ((n_labels, 1), 0.0),
    }
    return {
        name: rng.normal(0, scale, shape).astype(np.float32)
        for name, (shape, scale) in shapes_and_scales.items()
    }


def predict_positions(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return probabilities with axes (position, label, window). Padded positions are zero."""
    return _probabilities(weights, _forward(weights, _input_indices(windows)), windows)


def loss_and_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Compute mean cross-entropy per position and its gradients by backpropagation through time."""
    indices, trace = _input_indices(windows), []
    states = _forward(weights, indices, trace)
    errors = _probabilities(weights, states, windows)
    position, window = np.nonzero(windows != PADDING)
    loss = -np.log(errors[position, labels[window], window] + 1e-30).mean()
    errors[position, labels[window], window] -= 1
    errors /= len(position)

    d_logits = np.stack([errors, errors[::-1]], axis=1)
    d_output_states = d_logits.swapaxes(2, 3) @ weights["outputs"]
    recurrent_transposed = np.ascontiguousarray(weights["recurrent"].swapaxes(2, 3))
    d_inputs = np.empty((len(windows), _N_GATES, *states.shape[1:]), states.dtype)
    d_recurrent = np.zeros_like(recurrent_transposed)
    d_state = np.zeros_like(states[0])
    for step in reversed(range(len(windows))):
        (update, reset, candidate), hidden_proj = trace[step]
        d_state += d_output_states[step]
        d_candidate = d_state * (1 - update) * _activation_derivative(candidate)
        d_update = (
            d_state
            * (states[step] - candidate)
            * _activation_derivative(2 * update - 1)
            / 2
        )
        d_reset = d_candidate * hidden_proj * _activation_derivative(2 * reset - 1) / 2
        d_inputs[step] = d_hidden_proj = np.stack([d_update, d_reset, d_candidate])
        d_hidden_proj[2] *= reset
        d_recurrent += states[step].swapaxes(1, 2) @ d_hidden_proj
        d_state = d_state * update + (d_hidden_proj @ recurrent_transposed).sum(axis=0)
    return float(loss), {
        "inputs": _sum_by_symbol(d_inputs, indices),
        "recurrent": d_recurrent,
        "outputs": (d_logits @ states[1:]).sum(axis=0),
        "bias": errors.sum(axis=(0, 2))[:, None],
    }


def _input_indices(windows: np.ndarray) -> np.ndarray:
    """Return the row index into the input weights for each step and direction."""
    forward = windows.astype(np.intp)
    return np.stack([forward, forward[::-1] + _N_SYMBOLS], axis=1)


def _forward(
    weights: Weights, indices: np.ndarray, trace: list | None = None
) -> np.ndarray:
    """Return the initial state and the state after each step. Gates use ``(1 + ISRU(x)) / 2``."""
    recurrent = weights["recurrent"]
    n_units = weights["recurrent"].shape[-1]
    inputs = np.pad(weights["inputs"], [(0, 0), (0, 0), (0, 1), (0, 0)])
    inputs = inputs.reshape(_N_GATES, -1, n_units)
    states = np.empty((len(indices) + 1, *indices.shape[1:], n_units), recurrent.dtype)
    states[0] = 0
    for step_indices, state, next_state in zip(indices, states, states[1:]):
        gates = inputs.take(step_indices, axis=1)
        hidden_proj = state @ recurrent
        update_and_reset = gates[:2]
        update_and_reset += hidden_proj[:2]
        _activate_in_place(update_and_reset, spare=hidden_proj[:2])
        update_and_reset += 1
        update_and_reset *= 0.5
        update, reset, candidate = gates
        candidate += np.multiply(reset, hidden_proj[2], out=hidden_proj[0])
        _activate_in_place(candidate, spare=hidden_proj[0])
        np.subtract(state, candidate, out=next_state)
        next_state *= update
        next_state += candidate
        if trace is not None:
            trace.append((gates, hidden_proj[2]))
    return states


def _activate_in_place(values: np.ndarray, spare: np.ndarray) -> None:
    """Apply ISRU in place, mapping values to (-1, 1). Overwrites ``spare`` as a scratch buffer."""
    np.square(values, out=spare)
    spare += 1
    values /= np.sqrt(spare, out=spare)


def _activation_derivative(activations: np.ndarray) -> np.ndarray:
    """Compute the derivative of ``_activate_in_place`` from its output."""
    complement = 1 - activations * activations
    return complement * np.sqrt(complement)


def _probabilities(
    weights: Weights, states: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    direction_logits = weights["outputs"] @ states[1:].swapaxes(2, 3)
    logits = direction_logits[:, 0] + direction_logits[::-1, 1] + weights["bias"]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits * ((windows != PADDING) / exp_logits.sum(axis=1))[:, None]


def _sum_by_symbol(d_inputs: np.ndarray, indices: np.ndarray) -> np.ndarray:
    n_units = d_inputs.shape[-1]
    n_rows = _N_DIRECTIONS * _N_SYMBOLS
    flat_indices = (indices[..., None] * n_units + np.arange(n_units)).ravel()
    gates = d_inputs.swapaxes(0, 1)
    sums = np.stack(
        [np.bincount(flat_indices, gate.ravel(), n_rows * n_units) for gate in gates]
    )
    by_symbol = sums.reshape(_N_GATES, _N_DIRECTIONS, _N_SYMBOLS, n_units)
    return by_symbol[:, :, :PADDING].astype(d_inputs.dtype)
