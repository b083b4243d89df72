"""Forward and backward passes of a bidirectional GRU with attention pooling, in NumPy.

Inputs have shape (step, feature, window), so each time step is a few matrix products batched over
all windows and both directions.
"""

from collections.abc import Callable

import numpy as np

from tillhouse.llm.training import sigmoid

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise weights, with rows per direction ordered reset gate, update gate, candidate state."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "state": (2, 3 * hidden_size, hidden_size),
    }
    shapes["heads"] = (2, 2 * hidden_size)
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {"bias": np.zeros((2, 3 * hidden_size, 1)), "offset": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def run(
    weights: Weights, inputs: np.ndarray, attention_mask: np.ndarray
) -> tuple[np.ndarray, Callable]:
    """Run the forward pass and return each window's logit and a backward function.

    Attention covers the steps where ``attention_mask`` is true, and each window needs at least one.
    The backward function maps gradients of the logits to gradients of the weights and the inputs.
    """
    n_steps = len(inputs)
    hidden_size = weights["state"].shape[-1]
    reset_rows, update_rows, gate_rows, candidate_rows = (
        np.s_[:, start * hidden_size : end * hidden_size]
        for start, end in ((0, 1), (1, 2), (0, 2), (2, 3))
    )

    bidir_inputs = np.stack((inputs, inputs[::-1]), axis=1)
    states = np.zeros((n_steps + 1, 2, hidden_size, inputs.shape[-1]), inputs.dtype)
    activations = []
    for step in range(n_steps):
        input_proj = weights["input"] @ bidir_inputs[step] + weights["bias"]
        state_proj = weights["state"] @ states[step]
        gates = sigmoid(input_proj[gate_rows] + state_proj[gate_rows])
        candidate = np.tanh(
            input_proj[candidate_rows] + gates[reset_rows] * state_proj[candidate_rows]
        )
        states[step + 1] = states[step] + gates[update_rows] * (
            candidate - states[step]
        )
        activations.append((gates, candidate, state_proj))

    outputs = np.concatenate((states[1:, 0], states[:0:-1, 1]), axis=1)
    attention_scores, step_logits = (weights["heads"] @ outputs).swapaxes(0, 1)
    attention_scores = np.where(attention_mask, attention_scores, -np.inf)
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = attention * d_logits
        d_heads = np.stack(
            (d_step_logits * (step_logits - pooled), d_step_logits), axis=1
        )
        d_outputs = weights["heads"].T @ d_heads
        d_states = np.stack(
            (d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]), axis=1
        )

        d_input_projs = []
        d_state_projs = []
        d_recurrent = 0
        for step in reversed(range(n_steps)):
            gates, candidate, state_proj = activations[step]
            d_state = d_states[step] + d_recurrent
            d_pre_tanh = d_state * gates[update_rows] * (1 - candidate**2)
            d_gates = np.concatenate(
                (
                    d_pre_tanh * state_proj[candidate_rows],
                    d_state * (candidate - states[step]),
                ),
                1,
            )
            d_gates *= gates * (1 - gates)
            d_input_projs.append(np.concatenate((d_gates, d_pre_tanh), axis=1))
            d_state_projs.append(
                np.concatenate((d_gates, d_pre_tanh * gates[reset_rows]), axis=1)
            )
            d_recurrent = (
                d_state * (1 - gates[update_rows])
                + weights["state"].mT @ d_state_projs[-1]
            )

        d_input_projs = np.stack(d_input_projs[::-1])
        d_state_projs = np.stack(d_state_projs[::-1])
        gradients = {
            "input": (d_input_projs @ bidir_inputs.mT).sum(axis=0),
            "state": (d_state_projs @ states[:-1].mT).sum(axis=0),
            "heads": (d_heads @ outputs.mT).sum(axis=0),
            "bias": d_input_projs.sum(axis=(0, 3))[..., None],
            "offset": d_logits.sum(keepdims=True),
        }
        d_inputs = weights["input"].mT @ d_input_projs
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]

    return pooled + weights["offset"], backward


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in weights.items()
        }

    def step(self, gradients: Weights, learning_rates: dict[str, float]) -> None:
        self._steps += 1
        bias_correction = (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rates[name]
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + 1e-6)
            )
