"""A bidirectional GRU with attention pooling that outputs one logit per window.

The GRU cell follows Cho et al. (2014). The pooling follows Yang et al., "Hierarchical Attention Networks" (2016).
Inputs have shape (steps, windows, features).
"""

import numpy as np

from nestloom.llm.classifiers import sigmoid

DIRECTIONS = (slice(None), slice(None, None, -1))


class AttentiveGru:
    """A bidirectional GRU with attention. ``weights`` are indexed by direction, then gate: update, reset, candidate."""

    def __init__(self, input_size: int, hidden_size: int, rng: np.random.Generator):
        weights = {
            "input": rng.normal(0, input_size**-0.5, (2, 3, input_size, hidden_size)),
            "state": rng.normal(
                0, 0.5 * hidden_size**-0.5, (2, 3, hidden_size, hidden_size)
            ),
            "bias": np.zeros((2, 3, 1, hidden_size)),
            "attention": rng.normal(0, 0.1, (2, hidden_size)),
            "output": np.zeros((2, hidden_size)),
            "output_bias": np.zeros(1),
        }
        self.weights = {
            name: weight.astype(np.float32) for name, weight in weights.items()
        }

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self._pool(
            [
                self._run(inputs[order], direction)[order]
                for direction, order in enumerate(DIRECTIONS)
            ]
        )[0]

    def gradients(
        self, inputs: np.ndarray, labels: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return the gradients of the mean cross-entropy loss with respect to the weights and the inputs."""
        caches = [], []
        states = [
            self._run(inputs[order], direction, caches[direction])[order]
            for direction, order in enumerate(DIRECTIONS)
        ]
        logits, attention, step_logits = self._pool(states)
        grad_logits = (sigmoid(logits) - labels) / len(labels)
        grad_step_logits = attention * grad_logits
        grad_scores = grad_step_logits * (
            step_logits - (attention * step_logits).sum(axis=0)
        )

        gradients = {
            name: np.zeros_like(weight) for name, weight in self.weights.items()
        }
        gradients["output_bias"] += grad_logits.sum()
        grad_inputs = np.zeros_like(inputs)
        for direction, order in enumerate(DIRECTIONS):
            gradients["output"][direction] = np.tensordot(
                grad_step_logits, states[direction]
            )
            gradients["attention"][direction] = np.tensordot(
                grad_scores, states[direction]
            )
            grad_states = (
                grad_step_logits[..., None] * self.weights["output"][direction]
            )
            grad_states += grad_scores[..., None] * self.weights["attention"][direction]
            grad_gates, gradients["state"][direction] = self._run_back(
                grad_states[order], direction, caches[direction]
            )
            grad_gates = grad_gates[:, order].reshape(3, -1, grad_gates.shape[-1])
            gradients["input"][direction] = (
                inputs.reshape(-1, inputs.shape[-1]).T @ grad_gates
            )
            gradients["bias"][direction] = np.einsum("gwu->gu", grad_gates)[:, None]
            grad_inputs += (
                (grad_gates @ self.weights["input"][direction].mT)
                .sum(axis=0)
                .reshape(inputs.shape)
            )
        return gradients, grad_inputs

    def _run(
        self, inputs: np.ndarray, direction: int, cache: list | None = None
    ) -> np.ndarray:
        """Return the hidden state after each step. If given, ``cache`` collects activations for :meth:`_run_back`."""
        input_weights, state_weights, bias = (
            self.weights[name][direction] for name in ("input", "state", "bias")
        )
        states = np.zeros(
            (len(inputs) + 1, inputs.shape[1], bias.shape[-1]), inputs.dtype
        )
        bias = np.repeat(bias, inputs.shape[1], axis=1)
        for step_input, state, next_state in zip(inputs, states, states[1:]):
            input_proj = step_input @ input_weights
            state_proj = state @ state_weights
            input_proj += bias
            update, reset = sigmoid(input_proj[:2] + state_proj[:2])
            candidate = np.tanh(input_proj[2] + reset * state_proj[2])
            np.add(candidate, update * (state - candidate), out=next_state)
            if cache is not None:
                cache.append((state, update, reset, candidate, state_proj[2]))
        return states[1:]

    def _run_back(
        self, grad_states: np.ndarray, direction: int, cache: list
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time, returning gradients for each gate's input projection and the state weights."""
        state_weights_t = self.weights["state"][direction].mT.copy()
        grad_gates = np.empty((3, *grad_states.shape), grad_states.dtype)
        grad_weights = np.zeros_like(state_weights_t)
        grad_hidden = np.zeros_like(grad_states[0])
        for step in reversed(range(len(cache))):
            state, update, reset, candidate, state_proj = cache[step]
            grad_hidden += grad_states[step]
            grad_candidate = grad_hidden * (1 - update) * (1 - candidate**2)
            grad_gates[0, step] = (
                grad_hidden * (state - candidate) * update * (1 - update)
            )
            grad_gates[1, step] = grad_candidate * state_proj * reset * (1 - reset)
            grad_gates[2, step] = grad_candidate
            grad_state_proj = grad_gates[:, step].copy()
            grad_state_proj[2] *= reset
            grad_weights += state.T @ grad_state_proj
            grad_hidden = grad_hidden * update + (
                grad_state_proj @ state_weights_t
            ).sum(axis=0)
        return grad_gates, grad_weights

    def _pool(
        self, states: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return logits, attention weights and per-step logits. The linear output layer can run before pooling."""
        scores, step_logits = (
            sum(map(np.matmul, states, self.weights[name]))
            for name in ("attention", "output")
        )
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        return (
            (attention * step_logits).sum(axis=0) + self.weights["output_bias"],
            attention,
            step_logits,
        )
