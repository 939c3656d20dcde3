"""A bidirectional GRU with attention pooling and backpropagation, implemented in numpy.

Arrays are laid out as (step, feature, window), so that every step is one matrix product over all
windows. The two directions are stacked and computed together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Weights(NamedTuple):
    """Model parameters. The first three fields stack the update gate, reset gate and candidate rows per direction."""

    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    attention_keys: np.ndarray
    attention_query: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> Weights:
        def sample_normal(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

        return cls(
            sample_normal(2, 3 * hidden_size, input_size),
            sample_normal(2, 3 * hidden_size, hidden_size) / 2,
            np.zeros((2, 3 * hidden_size, 1), np.float32),
            sample_normal(hidden_size // 2, 2 * hidden_size),
            sample_normal(hidden_size // 2),
            sample_normal(2 * hidden_size),
            np.zeros(1, np.float32),
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    values = np.tanh(logits * 0.5)
    values += 1
    values *= 0.5
    return values


class ForwardPass:
    """A forward pass over a batch of windows, producing one logit per window."""

    def __init__(
        self, weights: Weights, inputs: np.ndarray, for_training: bool = False
    ) -> None:
        self.weights = weights
        self._inputs = inputs
        self._steps = []
        num_steps, _, num_windows = inputs.shape
        hidden_size = weights.from_state.shape[-1]
        self._states = np.empty((num_steps, 2 * hidden_size, num_windows), inputs.dtype)
        state = np.zeros((2, hidden_size, num_windows), inputs.dtype)
        for step in range(num_steps):
            input_proj = weights.from_input @ inputs[[step, -1 - step]]
            state_proj = weights.from_state @ state
            input_proj += weights.gate_bias
            gates = sigmoid(input_proj[:, :-hidden_size] + state_proj[:, :-hidden_size])
            candidate = np.tanh(
                input_proj[:, -hidden_size:]
                + gates[:, hidden_size:] * state_proj[:, -hidden_size:]
            )
            if for_training:
                self._steps.append(
                    (state, gates, state_proj[:, -hidden_size:], candidate)
                )
            state = candidate + gates[:, :hidden_size] * (state - candidate)
            self._states[step, :hidden_size], self._states[-1 - step, hidden_size:] = (
                state
            )

        self._keys = np.tanh(weights.attention_keys @ self._states)
        scores = weights.attention_query @ self._keys
        scores = np.exp(scores - scores.max(axis=0))
        self._attention = scores / scores.sum(axis=0)
        self._pooled = np.einsum("sw,sfw->fw", self._attention, self._states)
        self.logits = weights.output @ self._pooled + weights.output_bias

    def backward(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``grad_logits`` and return the loss gradients with respect to the weights and inputs."""
        weights = self.weights
        hidden_size = self.weights.from_state.shape[-1]
        grad_scores = (
            grad_logits
            * self._attention
            * (weights.output @ self._states - weights.output @ self._pooled)
        )
        grad_keys = (
            weights.attention_query[:, None]
            * grad_scores[:, None]
            * (1 - self._keys**2)
        )
        grad_states = (
            weights.output[:, None] * (grad_logits * self._attention)[:, None]
            + weights.attention_keys.T @ grad_keys
        )
        gradients = Weights(
            *map(np.zeros_like, weights[:3]),
            (grad_keys @ self._states.swapaxes(1, 2)).sum(axis=0),
            np.einsum("sw,skw->k", grad_scores, self._keys),
            self._pooled @ grad_logits,
            grad_logits.sum(keepdims=True),
        )

        grad_inputs = np.zeros_like(self._inputs)
        grad_state = 0
        for step, (prev_state, gates, state_proj, candidate) in reversed(
            list(enumerate(self._steps))
        ):
            grad_state = grad_state + np.stack(
                [grad_states[step, :hidden_size], grad_states[-1 - step, hidden_size:]]
            )
            grad_candidate = (
                grad_state * (1 - gates[:, :hidden_size]) * (1 - candidate**2)
            )
            grad_gates = (
                np.hstack(
                    [grad_state * (prev_state - candidate), grad_candidate * state_proj]
                )
                * gates
                * (1 - gates)
            )
            grad_input_proj = np.hstack([grad_gates, grad_candidate])
            grad_state_proj = np.hstack(
                [grad_gates, grad_candidate * gates[:, hidden_size:]]
            )
            gradients.from_input[...] += grad_input_proj @ self._inputs[
                [step, -1 - step]
            ].swapaxes(1, 2)
            gradients.from_state[...] += grad_state_proj @ prev_state.swapaxes(1, 2)
            gradients.gate_bias[...] += grad_input_proj.sum(axis=2, keepdims=True)
            grad_forward, grad_reverse = (
                weights.from_input.swapaxes(1, 2) @ grad_input_proj
            )
            grad_inputs[step] += grad_forward
            grad_inputs[-1 - step] += grad_reverse
            grad_state = (
                grad_state * gates[:, :hidden_size]
                + weights.from_state.swapaxes(1, 2) @ grad_state_proj
            )
        return gradients, grad_inputs
