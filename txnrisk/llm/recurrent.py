"""A bidirectional GRU with attention pooling, including its backward pass.

Sequences have shape (step, feature, batch), so that every gate is one contiguous block.
"""

from __future__ import annotations

import numpy as np

from txnrisk.llm.learning import random_weights, sigmoid, softmax

_DIRECTIONS = (slice(None), slice(None, None, -1))


class AttentiveGru:
    """Maps each sequence to one logit. Each direction's weight rows are ordered as reset, update and new gates."""

    def __init__(self, inputs: int, hidden_size: int, rng: np.random.Generator) -> None:
        self.hidden = hidden_size
        self.weights = {
            "input": random_weights(
                rng, 2, 3 * hidden_size, inputs, scale=inputs**-0.5
            ),
            "state": random_weights(
                rng, 2, 3 * hidden_size, hidden_size, scale=0.5 * hidden_size**-0.5
            ),
            "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
            "attention": random_weights(rng, 2 * hidden_size, scale=0.1),
            "output": random_weights(rng, 2 * hidden_size, scale=0.1),
            "bias": np.zeros(1, np.float32),
        }

    def _states(
        self, sequences: np.ndarray, caches: tuple[list, list] | None = None
    ) -> np.ndarray:
        """Return both directions' hidden states at every step, saving activations for backprop in ``caches``."""
        size, (num_steps, _, batch_size) = self.hidden, sequences.shape
        states = np.empty((num_steps, 2, size, batch_size), sequences.dtype)
        for direction, step_order in enumerate(_DIRECTIONS):
            w_input, w_state, bias = (
                self.weights[name][direction]
                for name in ("input", "state", "gate_bias")
            )
            state = np.zeros((size, batch_size), sequences.dtype)
            for step in range(num_steps)[step_order]:
                input_proj = w_input @ sequences[step] + bias
                state_proj = w_state @ state
                gates = sigmoid(input_proj[:-size] + state_proj[:-size])
                reset, update = gates[:size], gates[size:]
                new = np.tanh(input_proj[-size:] + reset * state_proj[-size:])
                if caches:
                    caches[direction].append(
                        (step, state, reset, update, new, state_proj[-size:])
                    )
                state = states[step, direction] = new + update * (state - new)
        return states.reshape(num_steps, 2 * size, batch_size)

    def _pool(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        attention = softmax(self.weights["attention"] @ states, axis=0)
        pooled = np.einsum("tb,thb->hb", attention, states)
        return attention, pooled, self.weights["output"] @ pooled + self.weights["bias"]

    def logits(self, sequences: np.ndarray) -> np.ndarray:
        return self._pool(self._states(sequences))[2]

    def gradients(
        self, sequences: np.ndarray, labels: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return the gradients of the mean logistic loss with respect to each weight and to the input sequences."""
        caches, size = ([], []), self.hidden
        states = self._states(sequences, caches)
        attention, pooled, logits = self._pool(states)
        d_logits = (sigmoid(logits) - labels.astype(logits.dtype)) / len(labels)
        d_pooled = np.outer(self.weights["output"], d_logits)
        d_attn_scores = attention * np.einsum("hb,thb->tb", d_pooled, states - pooled)
        d_states = (
            attention[:, None] * d_pooled
            + d_attn_scores[:, None] * self.weights["attention"][:, None]
        )

        grads = {
            name: np.zeros_like(self.weights[name])
            for name in ("input", "state", "gate_bias")
        }
        grads["attention"] = np.einsum("tb,thb->h", d_attn_scores, states)
        grads["output"], grads["bias"] = pooled @ d_logits, d_logits.sum(keepdims=True)
        d_sequences = np.zeros(sequences.shape, sequences.dtype)
        for direction, cache in enumerate(caches):
            d_state = 0
            for step, prev_state, reset, update, new, state_proj in reversed(cache):
                d_state = (
                    d_state + d_states[step, direction * size : (direction + 1) * size]
                )
                d_new = d_state * (1 - update) * (1 - new**2)
                d_gates = (
                    d_new * state_proj * reset * (1 - reset),
                    d_state * (prev_state - new) * update * (1 - update),
                )
                d_input_proj = np.concatenate([*d_gates, d_new])
                d_state_proj = np.concatenate([*d_gates, d_new * reset])
                grads["input"][direction] += d_input_proj @ sequences[step].T
                grads["state"][direction] += d_state_proj @ prev_state.T
                grads["gate_bias"][direction] += d_input_proj.sum(axis=1, keepdims=True)
                d_sequences[step] += self.weights["input"][direction].T @ d_input_proj
                d_state = (
                    d_state * update + self.weights["state"][direction].T @ d_state_proj
                )
        return grads, d_sequences
