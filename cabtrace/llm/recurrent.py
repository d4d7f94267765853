"""NumPy implementation of a bidirectional GRU with attention pooling, backpropagation and Adam.

Inputs have the shape (steps, features, windows), which keeps every gate contiguous in memory.
"""

from collections.abc import Mapping

import numpy as np

Weights = dict[str, np.ndarray]

_DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(n_features: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize weights with gate rows ordered update, reset, candidate. A constant feature acts as their bias."""
    shapes = {
        "attention": (n_hidden, 2 * n_hidden),
        "query": (n_hidden,),
        "output": (2 * n_hidden,),
    }
    for direction in _DIRECTIONS:
        shapes |= {
            f"{direction}_input": (3 * n_hidden, n_features),
            f"{direction}_state": (3 * n_hidden, n_hidden),
        }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    return {
        name: values.astype(np.float32)
        for name, values in (weights | {"bias": np.zeros(1)}).items()
    }


class ForwardPass:
    """Computes ``logits`` for a batch of windows. Set ``training`` to cache activations for backpropagation."""

    def __init__(
        self, weights: Weights, inputs: np.ndarray, training: bool = False
    ) -> None:
        self._weights, self._inputs = weights, inputs
        self._gates: dict[str, list] = {direction: [] for direction in _DIRECTIONS}
        n_hidden = len(weights["query"])
        self._states = np.empty(
            (len(inputs), 2 * n_hidden, inputs.shape[2]), inputs.dtype
        )
        for (direction, order), states in zip(
            _DIRECTIONS.items(), np.split(self._states, 2, axis=1)
        ):
            state = np.zeros_like(states[0])
            for step_input, step_output in zip(inputs[order], states[order]):
                input_proj = weights[f"{direction}_input"] @ step_input
                state_proj = weights[f"{direction}_state"] @ state
                gates = sigmoid(input_proj[: 2 * n_hidden] + state_proj[: 2 * n_hidden])
                update = gates[:n_hidden]
                reset = gates[n_hidden:]
                state_proj = state_proj[2 * n_hidden :]
                candidate = np.tanh(input_proj[2 * n_hidden :] + reset * state_proj)
                if training:
                    self._gates[direction].append(
                        (state, update, reset, state_proj, candidate)
                    )
                state = np.add(state, update * (candidate - state), out=step_output)
        self._keys = np.tanh(weights["attention"] @ self._states)
        scores = weights["query"] @ self._keys
        attention = np.exp(scores - scores.max(axis=0))
        self._attention = attention / attention.sum(axis=0)
        self._votes = weights["output"] @ self._states
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``grad_logits`` and return the loss gradients with respect to the weights and inputs."""
        weights, states = self._weights, self._states
        grad_step_logits = grad_logits * self._attention
        grad_scores = grad_step_logits * (self._votes - self._pooled)
        grad_key_proj = (
            weights["query"][:, None] * grad_scores[:, None] * (1 - self._keys**2)
        )
        grads = {
            "bias": grad_logits.sum(keepdims=True),
            "output": np.einsum("thb,tb->h", states, grad_step_logits),
            "query": np.einsum("thb,tb->h", self._keys, grad_scores),
            "attention": np.tensordot(grad_key_proj, states, ((0, 2), (0, 2))),
        }
        grad_states = (
            weights["output"][:, None] * grad_step_logits[:, None]
            + weights["attention"].T @ grad_key_proj
        )
        grad_inputs = np.zeros_like(self._inputs)
        for (direction, order), grad_outputs in zip(
            _DIRECTIONS.items(), np.split(grad_states, 2, axis=1)
        ):
            w_input = weights[f"{direction}_input"]
            w_state = weights[f"{direction}_state"]
            grad_w_input = np.zeros_like(w_input)
            grad_w_state = np.zeros_like(w_state)
            grad_state = 0
            for step in reversed(range(len(states))):
                state, update, reset, state_proj, candidate = self._gates[direction][
                    step
                ]
                grad_state = grad_state + grad_outputs[order][step]
                grad_candidate = grad_state * update * (1 - candidate**2)
                grad_update = grad_state * (candidate - state) * update * (1 - update)
                grad_reset = grad_candidate * state_proj * reset * (1 - reset)
                grad_input_proj = np.concatenate(
                    [grad_update, grad_reset, grad_candidate]
                )
                grad_state_proj = np.concatenate(
                    [grad_update, grad_reset, grad_candidate * reset]
                )
                grad_w_input += grad_input_proj @ self._inputs[order][step].T
                grad_w_state += grad_state_proj @ state.T
                grad_inputs[order][step] += w_input.T @ grad_input_proj
                grad_state = grad_state * (1 - update) + w_state.T @ grad_state_proj
            grads |= {
                f"{direction}_input": grad_w_input,
                f"{direction}_state": grad_w_state,
            }
        return grads, grad_inputs


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(
        self, gradients: Mapping[str, np.ndarray], learning_rates: Mapping[str, float]
    ) -> None:
        self._steps += 1
        bias_correction = (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rates[name]
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + 1e-6)
            )
