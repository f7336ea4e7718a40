"""Training and inference for a bidirectional GRU that classifies every byte of a window.

Windows are byte arrays of shape (steps, windows), padded with ``PAD``. Both directions are computed together
along a separate axis, with the backward direction reading the reversed window. Gates are ordered update, reset,
candidate. The input weights for ``PAD`` are zero, so the backward state is still zero at a text's last byte.

Gates use the hard sigmoid ``clip(x, 0, 1)`` and candidates use the softsign ``x / (1 + |x|)``, because exponentials
would dominate the runtime of a pass over the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from pitwall.llm.adam import Adam

PAD = 256
_SYMBOLS = PAD + 1
_MAX_GRADIENT_NORM = 1.0


class Network(NamedTuple):
    """The network weights, or their gradients."""

    inputs: np.ndarray  # shape: (gates, directions * symbols, units)
    recurrent: np.ndarray  # shape: (gates, directions, units, units)
    outputs: np.ndarray  # shape: (directions, classes, units)
    bias: np.ndarray  # shape: (classes, 1)


def init_network(n_units: int, n_classes: int, rng: np.random.Generator) -> Network:
    """Initialise random weights, biasing the update gates so that each unit starts with a different decay rate."""
    scales = np.array([0.05, 0.05, 0.5])[:, None, None]
    inputs = scales * rng.normal(size=(3, 2 * _SYMBOLS, n_units))
    inputs[0] += np.linspace(0.2, 0.85, n_units)
    inputs[1] += 0.5
    inputs[:, PAD::_SYMBOLS] = 0
    recurrent = (
        scales[..., None] * rng.normal(size=(3, 2, n_units, n_units)) / np.sqrt(n_units)
    )
    weights = (
        inputs,
        recurrent,
        rng.normal(0, 0.3, (2, n_classes, n_units)),
        np.zeros((n_classes, 1)),
    )
    return Network(*(weight.astype(np.float32) for weight in weights))


def predict_position_probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return per-position class probabilities of shape (steps, classes, windows), with zeros at padded positions."""
    directional_logits = [
        network.outputs @ state.mT
        for state, *_ in _forward_pass(network, _to_bidirectional_symbols(windows))
    ]
    return _masked_softmax(network, np.stack(directional_logits), windows)


def compute_gradients(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute gradients by backpropagation through time.

    The loss is the mean cross-entropy of all non-padding positions against their window's label.
    """
    symbols = _to_bidirectional_symbols(windows)
    is_text = windows != PAD
    activations = list(_forward_pass(network, symbols))
    states = np.stack([state for state, *_ in activations])
    prev_states = np.concatenate((np.zeros_like(states[:1]), states[:-1]))

    d_logits = _masked_softmax(network, network.outputs @ states.mT, windows)
    d_logits[:, labels, np.arange(len(labels))] -= is_text
    d_logits /= is_text.sum()
    d_directional_logits = np.stack((d_logits, d_logits[::-1]), axis=1)
    d_states = d_directional_logits.mT @ network.outputs

    d_inputs = np.empty((3, *states.shape), states.dtype)
    d_recurrent = np.zeros_like(network.recurrent)
    d_state = 0
    for step in reversed(range(len(activations))):
        _, (update, reset), candidate, hidden_proj = activations[step]
        d_state = d_state + d_states[step]
        d_candidate = d_state * (1 - update) * (1 - np.abs(candidate)) ** 2
        d_update = (
            d_state * (prev_states[step] - candidate) * ((update > 0) & (update < 1))
        )
        d_reset = d_candidate * hidden_proj * ((reset > 0) & (reset < 1))
        d_inputs[:, step] = d_update, d_reset, d_candidate
        d_hidden_proj = np.stack((d_update, d_reset, d_candidate * reset))
        d_recurrent += prev_states[step].mT @ d_hidden_proj
        d_state = d_state * update + (d_hidden_proj @ network.recurrent.mT).sum(axis=0)

    n_units = states.shape[-1]
    flat_indices = (symbols[..., None] * n_units + np.arange(n_units)).ravel()
    d_table = np.stack(
        [
            np.bincount(flat_indices, d_gate.ravel(), 2 * _SYMBOLS * n_units)
            for d_gate in d_inputs
        ]
    )
    d_table = d_table.reshape(network.inputs.shape)
    d_table[:, PAD::_SYMBOLS] = 0
    return Network(
        d_table,
        d_recurrent,
        (d_directional_logits @ states).sum(axis=0),
        d_logits.sum(axis=(0, 2))[:, None],
    )


def train(
    network: Network,
    sample_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    steps: int,
    lr: float,
) -> None:
    """Train the network in place on ``steps`` batches of windows and labels, with linear learning rate decay."""
    optimiser = Adam(network)
    for step in range(steps):
        grads = compute_gradients(network, *sample_batch())
        norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
        scale = _MAX_GRADIENT_NORM / max(norm, _MAX_GRADIENT_NORM)
        optimiser.step([grad * scale for grad in grads], lr * (1 - step / steps))


def _to_bidirectional_symbols(windows: np.ndarray) -> np.ndarray:
    return np.stack((windows, windows[::-1] + _SYMBOLS), axis=1).astype(np.intp)


def _forward_pass(
    network: Network, symbols: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each step's new hidden state, both gates, the candidate, and the candidate's hidden state projection."""
    state = np.zeros(
        (*symbols.shape[1:], network.inputs.shape[-1]), network.inputs.dtype
    )
    for step_symbols in symbols:
        input_proj = network.inputs.take(step_symbols, axis=1)
        hidden_proj = state @ network.recurrent
        gates, candidate = input_proj[:2], input_proj[2]
        gates += hidden_proj[:2]
        gates.clip(0, 1, out=gates)
        candidate += gates[1] * hidden_proj[2]
        candidate /= np.abs(candidate) + 1
        state = state - candidate
        state *= gates[0]
        state += candidate
        yield state, gates, candidate, hidden_proj[2]


def _masked_softmax(
    network: Network, directional_logits: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    logits = directional_logits[:, 0] + directional_logits[::-1, 1] + network.bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits * (
        (windows != PAD)[:, None] / exp_logits.sum(axis=1, keepdims=True)
    )
