"""A small GRU network for next-symbol prediction (Cho et al., "Learning phrase representations", 2014).

The output is a class-factored softmax: it predicts a class, then a symbol within that class (Goodman,
"Classes for fast maximum entropy training", 2001). Each document ends with ``END_SYMBOL``, which is also
the first input of the next document. State arrays have one row per hidden unit and one column per token.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from reelfit.llm.ragged import lengths_to_offsets, concat_ranges, run_offsets

END_SYMBOL = 0
_TOKENS_PER_WINDOW = 8192


class Layers(NamedTuple):
    """Per-layer views into a flat parameter array. The last column of each output layer is its bias."""

    inputs: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    members: np.ndarray


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions: the number of hidden units, output classes and symbols per class."""

    n_hidden: int = 12
    n_classes: int = 32
    class_size: int = 32

    @property
    def n_symbols(self) -> int:
        """The vocabulary size."""
        return self.n_classes * self.class_size

    @property
    def n_parameters(self) -> int:
        """The length of the flat parameter array."""
        return int(sum(map(np.prod, self._layer_shapes())))

    def layers(self, parameters: np.ndarray) -> Layers:
        """Split a flat parameter array into per-layer views."""
        shapes = self._layer_shapes()
        parts = np.split(
            parameters, np.cumsum([np.prod(shape) for shape in shapes[:-1]])
        )
        return Layers(
            *(part.reshape(shape) for part, shape in zip(parts, shapes, strict=True))
        )

    def _layer_shapes(self) -> list[tuple[int, ...]]:
        n = self.n_hidden
        return [
            (self.n_symbols, 3 * n),
            (3 * n, n),
            (self.n_classes, n + 1),
            (self.n_classes, self.class_size, n + 1),
        ]


@dataclass(frozen=True)
class Network:
    """A GRU network, defined by its shape and a flat array of float32 parameters."""

    shape: NetworkShape
    parameters: np.ndarray

    @classmethod
    def initial(cls, shape: NetworkShape, frequencies: np.ndarray, seed: int) -> Self:
        """Randomly initialize a network to predict roughly in proportion to ``frequencies``, which must be positive."""
        parameters = (
            np.random.default_rng(seed)
            .normal(0, 0.1, shape.n_parameters)
            .astype(np.float32)
        )
        layers = shape.layers(parameters)
        freq_by_class = frequencies.reshape(shape.n_classes, -1)
        # Bias the update gate toward retaining the previous state.
        layers.inputs[:, : shape.n_hidden] += np.linspace(-1, 3, shape.n_hidden)
        layers.classes[:, -1] = np.log(freq_by_class.sum(axis=1) / freq_by_class.sum())
        layers.members[:, :, -1] = np.log(
            freq_by_class / freq_by_class.sum(axis=1, keepdims=True)
        )
        return cls(shape, parameters)

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each document.

        Documents are batched in descending order of length, so the active ones are always a prefix
        of the batch. The hidden state carries over from one window of time steps to the next.
        """
        layers = self.shape.layers(self.parameters)
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        starts = offsets[order]
        n_active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
        state = np.zeros((self.shape.n_hidden, len(order)), self.parameters.dtype)
        totals = np.zeros(len(order))
        window_bounds = run_offsets(
            lengths_to_offsets(n_active)[:-1] // _TOKENS_PER_WINDOW
        )
        for start, stop in zip(window_bounds, window_bounds[1:], strict=False):
            batch_sizes = n_active[start:stop]
            doc_idx = concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
            positions = starts[doc_idx] + np.repeat(np.arange(start, stop), batch_sizes)
            input_proj = np.ascontiguousarray(
                layers.inputs.take(symbols[positions - 1], axis=0).T
            )
            states = np.ones((self.shape.n_hidden + 1, len(positions)), state.dtype)
            for offset, batch_size in zip(
                lengths_to_offsets(batch_sizes).tolist(),
                batch_sizes.tolist(),
                strict=False,
            ):
                state = _gru_step(
                    layers.recurrent,
                    input_proj[:, offset : offset + batch_size],
                    state[:, :batch_size],
                )[0]
                states[:-1, offset : offset + batch_size] = state
            totals += np.bincount(
                doc_idx,
                _target_log_probs(layers, states, symbols[positions])[0],
                len(order),
            )
        return totals[np.argsort(order)]

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through one window of shape (time steps, batch size).

        Returns the gradient of the negative log-likelihood and the final hidden state.
        """
        layers = self.shape.layers(self.parameters)
        n = self.shape.n_hidden
        gradient = np.zeros_like(self.parameters)
        grads = self.shape.layers(gradient)
        input_proj = np.ascontiguousarray(
            layers.inputs.take(inputs, axis=0).transpose(0, 2, 1)
        )
        carry_mask = (inputs != END_SYMBOL).astype(state.dtype)
        states = np.ones((n + 1, *inputs.shape), state.dtype)
        tape = []
        for step in range(len(inputs)):
            prev_state = state * carry_mask[step]
            state, *activations = _gru_step(
                layers.recurrent, input_proj[step], prev_state
            )
            states[:-1, step] = state
            tape.append((prev_state, *activations))
        d_outputs = _target_log_probs(
            layers, states.reshape(n + 1, -1), targets.ravel(), grads
        )[1].reshape(states.shape)

        d_input_proj = np.empty_like(input_proj)
        d_state = 0
        for step, (prev_state, gates, candidate, hidden_proj) in reversed(
            list(enumerate(tape))
        ):
            d_state = d_state + d_outputs[:-1, step]
            d_preact = d_input_proj[step]
            d_carry = d_state * gates[:n]
            d_preact[2 * n :] = (d_state - d_carry) * (1 - candidate * candidate)
            d_preact[:n], d_preact[n : 2 * n] = (
                d_state * (prev_state - candidate),
                d_preact[2 * n :] * hidden_proj,
            )
            d_preact[: 2 * n] *= gates * (1 - gates)
            d_hidden_proj = d_preact.copy()
            d_hidden_proj[2 * n :] *= gates[n:]
            grads.recurrent[:] += d_hidden_proj @ prev_state.T
            d_state = (d_carry + layers.recurrent.T @ d_hidden_proj) * carry_mask[step]
        input_ids = inputs.ravel().astype(np.intp)
        for unit in range(3 * n):
            grads.inputs[:, unit] = np.bincount(
                input_ids, d_input_proj[:, unit].ravel(), self.shape.n_symbols
            )
        return gradient, state


class Trainer:
    """Trains a copy of a network using truncated backpropagation through time and Adam."""

    def __init__(self, network: Network, learning_rate: float, window: int):
        self.network = Network(network.shape, network.parameters.copy())
        self._learning_rate = learning_rate
        self._window = window
        self._n_updates = 0
        self._mean, self._square = np.zeros((2, network.shape.n_parameters), np.float32)

    def learn(self, symbols: np.ndarray) -> None:
        """Run one training pass over a stream of concatenated documents."""
        for inputs, targets in self._lanes(symbols):
            state = np.zeros((self.network.shape.n_hidden, inputs.shape[1]), np.float32)
            for start in range(0, len(inputs), self._window):
                steps = slice(start, start + self._window)
                gradient, state = self.network.gradient(
                    inputs[steps], targets[steps], state
                )
                self._update(gradient)

    def _lanes(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Split the stream into a batch of equal-length sequences, followed by the remainder as a batch of one.

        Short streams use a smaller batch size so that they get more updates.
        """
        batch_size = int(
            np.clip(
                len(symbols) // (64 * self._window),
                1,
                max(_TOKENS_PER_WINDOW // self._window, 1),
            )
        )
        inputs = np.roll(symbols, 1)
        n_batched = len(symbols) - len(symbols) % batch_size
        yield inputs[:n_batched].reshape(batch_size, -1).T.copy(), symbols[
            :n_batched
        ].reshape(batch_size, -1).T.copy()
        yield inputs[n_batched:, None], symbols[n_batched:, None]

    def _update(self, gradient: np.ndarray) -> None:
        self._n_updates += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = (
            self._learning_rate
            * (1 - 0.99**self._n_updates) ** 0.5
            / (1 - 0.9**self._n_updates)
        )
        self.network.parameters[:] -= (
            step_size * self._mean / (np.sqrt(self._square) + 1e-2)
        )


def _gru_step(
    recurrent_weights: np.ndarray, input_proj: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run one GRU step and return the next state, followed by the activations needed for backpropagation.

    These are the update and reset gates, the candidate state, and the candidate's hidden projection.
    """
    n = len(state)
    hidden_proj = recurrent_weights @ state
    gates = 0.5 + 0.5 * np.tanh(0.5 * (input_proj[: 2 * n] + hidden_proj[: 2 * n]))
    candidate = np.tanh(input_proj[2 * n :] + gates[n:] * hidden_proj[2 * n :])
    return (
        candidate + gates[:n] * (state - candidate),
        gates,
        candidate,
        hidden_proj[2 * n :],
    )


def _target_log_probs(
    layers: Layers, states: np.ndarray, targets: np.ndarray, grads: Layers | None = None
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the log probability of each target and, if ``grads`` is given, the loss gradient for ``states``.

    The gradients of the output layers are written into ``grads`` in place.
    """
    classes, members = np.divmod(targets, layers.members.shape[1])
    order = np.argsort(classes, kind="stable")
    bounds = run_offsets(classes[order]).tolist()
    sorted_states = states.take(order, axis=1)
    class_slices = [
        (classes[order[start]], slice(start, stop))
        for start, stop in zip(bounds, bounds[1:], strict=False)
    ]
    class_logits = layers.classes @ states
    member_logits = np.empty((layers.members.shape[1], len(order)), states.dtype)
    for class_id, columns in class_slices:
        np.matmul(
            layers.members[class_id],
            sorted_states[:, columns],
            out=member_logits[:, columns],
        )
    log_probs = _log_softmax_at(class_logits, classes, grads is not None)
    log_probs[order] += _log_softmax_at(
        member_logits, members[order], grads is not None
    )
    if grads is None:
        return log_probs, None

    grads.classes[:] = class_logits @ states.T
    d_sorted_states = np.empty_like(sorted_states)
    inverse_order = np.empty_like(order)
    for class_id, columns in class_slices:
        grads.members[class_id] = (
            member_logits[:, columns] @ sorted_states[:, columns].T
        )
        np.matmul(
            layers.members[class_id].T,
            member_logits[:, columns],
            out=d_sorted_states[:, columns],
        )
    inverse_order[order] = np.arange(len(order))
    return log_probs, layers.classes.T @ class_logits + d_sorted_states.take(
        inverse_order, axis=1
    )


def _log_softmax_at(
    logits: np.ndarray, targets: np.ndarray, compute_grad: bool
) -> np.ndarray:
    """Return the log-softmax of each column at its target row.

    ``logits`` is always overwritten. If ``compute_grad`` is set, it holds the loss gradient on return.
    """
    flat_idx = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits.take(flat_idx)
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if compute_grad:
        logits *= 1 / sum_exp
        logits.ravel()[flat_idx] -= 1
    return target_logits - np.log(sum_exp)
