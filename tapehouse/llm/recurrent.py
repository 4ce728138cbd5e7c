"""Bidirectional GRU with attention pooling: forward pass, backward pass and Adam optimiser.

Arrays have shape (step, direction, feature, window). This lets a single batched matrix multiplication advance both
directions at each step, and keeps each gate contiguous in memory.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """Activations cached during the forward pass for use in the backward pass."""

    inputs: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    keys: np.ndarray
    attention: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.tanh(values * 0.5) * 0.5 + 0.5


def init_weights(
    rng: np.random.Generator, input_size: int, hidden_size: int, key_size: int
) -> Weights:
    """Initialise random weights and zero biases. GRU rows are ordered as update gate, reset gate, candidate state."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "key": (key_size, 2 * hidden_size),
        "query": (key_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)
        for name, shape in shapes.items()
    }
    return weights | {
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "bias": np.zeros(1, np.float32),
    }


def forward(
    weights: Weights, embeddings: np.ndarray, mask: np.ndarray, traced: bool = False
) -> tuple[np.ndarray, ForwardCache]:
    """Compute one logit per window. `embeddings` has shape (step, window, feature); `mask` is false for padding."""
    hidden_size = weights["recurrent"].shape[-1]
    inputs = np.stack([embeddings, embeddings[::-1]], axis=1).swapaxes(2, 3)
    state = np.zeros((2, hidden_size, mask.shape[1]), embeddings.dtype)
    states = np.empty((len(mask), 2 * hidden_size, mask.shape[1]), embeddings.dtype)
    steps = []
    for step, step_input in enumerate(inputs):
        input_proj = weights["input"] @ step_input + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(
            input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
        )
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        candidate_proj = hidden_proj[:, 2 * hidden_size :]
        candidate = np.tanh(input_proj[:, 2 * hidden_size :] + reset * candidate_proj)
        if traced:
            steps.append((state, update, reset, candidate_proj, candidate))
        state = state + update * (candidate - state)
        states[step, :hidden_size], states[-1 - step, hidden_size:] = state

    keys = np.tanh(weights["key"] @ states)
    scores = np.where(mask, weights["query"] @ keys, -1e4)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    logits = (attention * (weights["output"] @ states)).sum(axis=0) + weights["bias"]
    return logits, ForwardCache(inputs, steps, states, keys, attention)


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Compute gradients for the weights and input embeddings using backpropagation through time."""
    hidden_size = weights["recurrent"].shape[-1]
    values = weights["output"] @ cache.states
    d_values = cache.attention * d_logits
    d_scores = d_values * (values - (cache.attention * values).sum(axis=0))
    d_keys = weights["query"][:, None] * d_scores[:, None] * (1 - cache.keys**2)
    d_states = (
        weights["output"][:, None] * d_values[:, None] + weights["key"].T @ d_keys
    )
    d_states = np.stack(
        [d_states[:, :hidden_size], d_states[::-1, hidden_size:]], axis=1
    )

    d_input_proj = np.empty(
        (len(d_states), 2, 3 * hidden_size, len(d_logits)), d_states.dtype
    )
    d_recurrent = np.zeros_like(weights["recurrent"])
    d_state = 0
    for step, (prev_state, update, reset, candidate_proj, candidate) in reversed(
        list(enumerate(cache.steps))
    ):
        d_state = d_state + d_states[step]
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * candidate_proj * reset * (1 - reset)
        d_input_proj[step] = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_hidden_proj = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        d_recurrent += d_hidden_proj @ prev_state.mT
        d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj

    gradients = {
        "input": (d_input_proj @ cache.inputs.mT).sum(axis=0),
        "recurrent": d_recurrent,
        "key": (d_keys @ cache.states.mT).sum(axis=0),
        "query": np.einsum("skw,sw->k", cache.keys, d_scores),
        "output": np.einsum("sfw,sw->f", cache.states, d_values),
        "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "bias": d_logits.sum(keepdims=True),
    }
    d_inputs = d_input_proj.mT @ weights["input"]
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimiser that updates the weights in place."""

    def __init__(self, weights: Weights) -> None:
        self.weights = weights
        self.moments = {
            name: np.zeros((2, *values.shape), np.float32)
            for name, values in weights.items()
        }
        self.steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self.steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self.moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self.steps)) + 1e-5
            self.weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self.steps) / denominator
            )
