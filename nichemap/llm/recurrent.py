"""A bidirectional GRU with attention pooling that maps a window of vectors to a single logit.

Arrays are laid out as [step, feature, window], so each operation is vectorized over a batch of windows. The forward
and backward directions are computed together along an extra axis.
"""

from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function via tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights. Rows of `input` and `state` are ordered as update gate, reset gate, candidate."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "state": (2, 3 * hidden_size, hidden_size),
        "attention": (hidden_size, 2 * hidden_size),
        "context": (hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.standard_normal(shape) / np.sqrt(shape[-1])
        for name, shape in shapes.items()
    }
    weights |= {
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


@dataclass(frozen=True)
class GruForwardPass:
    """The result of a forward pass: the `logits` and the activations cached for backpropagation."""

    weights: Weights
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attended: np.ndarray
    attention: np.ndarray
    votes: np.ndarray
    logits: np.ndarray

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate through time and return the gradients with respect to the weights and the inputs."""
        weights = self.weights
        hidden_size = self.weights["state"].shape[2]
        d_step_logits = self.attention * d_logits
        d_scores = d_step_logits * (
            self.votes - (self.attention * self.votes).sum(axis=0)
        )
        d_attention_proj = (
            d_scores[:, None] * weights["context"][:, None] * (1 - self.attended**2)
        )
        d_states = (
            d_step_logits[:, None] * weights["output"][:, None]
            + weights["attention"].T @ d_attention_proj
        )
        grads = {name: np.zeros_like(values) for name, values in weights.items()} | {
            "output_bias": d_logits.sum(keepdims=True),
            "output": np.einsum("tb,tfb->f", d_step_logits, self.states),
            "context": np.einsum("tb,tfb->f", d_scores, self.attended),
            "attention": (d_attention_proj @ self.states.mT).sum(axis=0),
        }

        d_states = np.stack(
            [d_states[:, :hidden_size], d_states[::-1, hidden_size:]], axis=1
        )
        d_inputs, d_state = [], 0
        for (inputs, mask, prev_state, state_proj, gates, candidate), d_output in zip(
            self.steps[::-1], d_states[::-1]
        ):
            update = gates[:, :hidden_size] * mask
            reset = gates[:, hidden_size:]
            d_state = d_state + d_output
            d_candidate = d_state * update * (1 - candidate**2)
            d_gates = np.concatenate(
                [d_state * (candidate - prev_state) * mask, d_candidate * state_proj],
                axis=1,
            )
            d_gates *= gates * (1 - gates)
            d_input_proj = np.concatenate([d_gates, d_candidate], axis=1)
            d_state_proj = np.concatenate([d_gates, d_candidate * reset], axis=1)
            grads["input"] += d_input_proj @ inputs.mT
            grads["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
            grads["state"] += d_state_proj @ prev_state.mT
            d_inputs.append(weights["input"].mT @ d_input_proj)
            d_state = d_state * (1 - update) + weights["state"].mT @ d_state_proj
        d_inputs = np.stack(d_inputs)
        return grads, d_inputs[::-1, 0] + d_inputs[:, 1]


def run(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, learning: bool = False
) -> GruForwardPass:
    """Run a forward pass over windows of `inputs`. `mask` has shape [step, window] and is false for padding."""
    hidden_size, (seq_len, _, batch_size) = weights["state"].shape[2], inputs.shape
    state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
    states = np.empty((seq_len, 2 * hidden_size, batch_size), inputs.dtype)
    step_cache = []
    step_mask = mask[:, None].astype(inputs.dtype)
    for step in range(seq_len):
        positions = [step, seq_len - 1 - step]
        step_inputs = inputs[positions]
        input_proj = weights["input"] @ step_inputs
        state_proj = weights["state"] @ state
        input_proj += weights["gate_bias"]
        gates = sigmoid(input_proj[:, :-hidden_size] + state_proj[:, :-hidden_size])
        candidate = np.tanh(
            input_proj[:, -hidden_size:]
            + gates[:, hidden_size:] * state_proj[:, -hidden_size:]
        )
        if learning:
            step_cache.append(
                (
                    step_inputs,
                    step_mask[positions],
                    state,
                    state_proj[:, -hidden_size:],
                    gates,
                    candidate,
                )
            )
        state = state + gates[:, :hidden_size] * step_mask[positions] * (
            candidate - state
        )
        states[positions[0], :hidden_size], states[positions[1], hidden_size:] = state

    attention_hidden = np.tanh(weights["attention"] @ states)
    scores = np.where(mask, weights["context"] @ attention_hidden, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ states
    logits = (attention * step_logits).sum(axis=0) + weights["output_bias"]
    return GruForwardPass(
        weights, step_cache, states, attention_hidden, attention, step_logits, logits
    )


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimization step using the given gradients."""
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-6
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / scale
            )
