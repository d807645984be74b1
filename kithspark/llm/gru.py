"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Arrays are laid out as (step, direction, feature, window), so one matrix multiplication advances both
directions for a whole batch of windows, and each gate is a contiguous block.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def softmax(x: np.ndarray) -> np.ndarray:
    """Compute the softmax along the first axis."""
    exp_x = np.exp(x - x.max(axis=0))
    return exp_x / exp_x.sum(axis=0)


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights. Gate rows are (update, reset, candidate); head rows are (attention, value)."""
    n_gates = 3 * n_hidden
    shapes = {
        "input": (n_gates, n_inputs),
        "recurrent": (n_gates, n_hidden),
        "heads": (2, n_hidden),
    }
    weights = {
        name: rng.normal(0, shape[1] ** -0.5, (2, *shape))
        for name, shape in shapes.items()
    }
    weights |= {"gate_bias": np.zeros((2, n_gates, 1)), "bias": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(
    weights: Weights, inputs: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return one logit per window for ``inputs`` of shape (step, window, feature).

    If ``cache`` is given, the intermediate values needed by :func:`backward` are appended to it.
    """
    n_steps, n_windows, _ = inputs.shape
    n_hidden = weights["recurrent"].shape[2]
    state = np.zeros((2, n_hidden, n_windows), inputs.dtype)
    heads = np.empty((n_steps, 2, 2, n_windows), inputs.dtype)
    for step in range(n_steps):
        step_input = inputs[[step, -1 - step]]
        input_proj = weights["input"] @ step_input.swapaxes(1, 2) + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, : 2 * n_hidden] + hidden_proj[:, : 2 * n_hidden])
        update = gates[:, :n_hidden]
        reset = gates[:, n_hidden:]
        candidate = np.tanh(
            input_proj[:, 2 * n_hidden :] + reset * hidden_proj[:, 2 * n_hidden :]
        )
        prev_state = state
        state = candidate + update * (state - candidate)
        heads[step] = weights["heads"] @ state
        if cache is not None:
            cache.append(
                (
                    step_input,
                    prev_state,
                    update,
                    reset,
                    hidden_proj[:, 2 * n_hidden :],
                    candidate,
                    state,
                )
            )
    token_outputs = heads[:, 0] + heads[::-1, 1]
    attention = softmax(token_outputs[:, 0])
    values = token_outputs[:, 1]
    pooled = (attention * values).sum(axis=0)
    if cache is not None:
        cache.append(np.stack([attention * (values - pooled), attention], axis=1))
    return pooled + weights["bias"]


def backward(
    weights: Weights, cache: list, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the gradients with respect to the weights and the inputs."""
    *steps, pooling_grads = cache
    d_heads = np.stack([pooling_grads, pooling_grads[::-1]], axis=1) * d_logits
    gradients = {
        name: np.zeros_like(weights[name])
        for name in ("input", "recurrent", "heads", "gate_bias")
    }
    d_inputs = np.zeros((len(steps), *steps[0][0].shape[1:]), d_logits.dtype)
    d_state = 0
    for step in reversed(range(len(steps))):
        (
            step_input,
            prev_state,
            update,
            reset,
            candidate_hidden_proj,
            candidate,
            state,
        ) = steps[step]
        d_state = d_state + weights["heads"].swapaxes(1, 2) @ d_heads[step]
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_update = d_state * (prev_state - candidate) * update * (1 - update)
        d_reset = d_candidate * candidate_hidden_proj * reset * (1 - reset)
        d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_hidden_proj = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        gradients["heads"] += d_heads[step] @ state.swapaxes(1, 2)
        gradients["input"] += d_input_proj @ step_input
        gradients["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
        gradients["recurrent"] += d_hidden_proj @ prev_state.swapaxes(1, 2)
        d_step_input = d_input_proj.swapaxes(1, 2) @ weights["input"]
        d_inputs[step] += d_step_input[0]
        d_inputs[-1 - step] += d_step_input[1]
        d_state = d_state * update + weights["recurrent"].swapaxes(1, 2) @ d_hidden_proj
    return gradients | {"bias": d_logits.sum(keepdims=True)}, d_inputs


class Adam:
    """Adam optimizer with the standard decay rates. Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._n_steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one bias-corrected update to the weights."""
        self._n_steps += 1
        step_size = (
            learning_rate * (1 - 0.999**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
