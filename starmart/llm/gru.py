"""A gated recurrent unit (GRU) language model with a class-factored softmax.

Symbol ``s`` is member ``s % class_size`` of class ``s // class_size``, and its probability is
P(class) * P(member | class). Symbol 0 marks both the end of a sequence and the start of the next.
Hidden states have shape (hidden, batch), so that each gate is one contiguous block.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from math import prod

import numpy as np

END_SYMBOL = 0

_MAX_LANES = 512
_MIN_UPDATES = 64
_SCORING_WINDOW = 4096


@dataclass(frozen=True)
class NetworkShape:
    """The dimensions of a network."""

    classes: int = 32
    class_size: int = 32
    embedding: int = 16
    hidden: int = 16
    #: Truncated backpropagation length in steps. The hidden state carries over between windows.
    window: int = 16

    @property
    def symbols(self) -> int:
        return self.classes * self.class_size

    def layout(self) -> list[tuple[int, ...]]:
        """Return the shapes of the parameter arrays, in the order ``Network`` unpacks them."""
        return [
            (self.symbols, self.embedding),
            (3 * self.hidden, self.embedding),
            (3 * self.hidden, self.hidden),
            (self.classes, self.hidden),
            (self.classes, 1),
            (self.classes, self.class_size, self.hidden),
            (self.classes, self.class_size, 1),
        ]


class Network:
    """Named views into a flat vector of parameters or gradients."""

    def __init__(self, shape: NetworkShape, flat: np.ndarray):
        self.shape, self.flat = shape, flat
        parts = np.split(flat, np.cumsum([prod(size) for size in shape.layout()])[:-1])
        (
            self.embeddings,
            self.input_weights,
            self.state_weights,
            self.class_weights,
            self.class_bias,
            self.member_weights,
            self.member_bias,
        ) = (part.reshape(size) for part, size in zip(parts, shape.layout()))

    @classmethod
    def unigram(
        cls, shape: NetworkShape, frequencies: np.ndarray, seed: int
    ) -> "Network":
        """Initialise an untrained network that predicts the unigram distribution."""
        network = cls(shape, np.zeros(sum(map(prod, shape.layout())), np.float32))
        rng = np.random.default_rng(seed)
        for weights in (
            network.embeddings,
            network.input_weights,
            network.state_weights,
        ):
            weights[:] = rng.normal(0, 0.2, weights.shape)
        # A constant input acts as the update gate's bias, so the state initially changes slowly.
        network.embeddings[:, 0] = 1
        network.input_weights[: shape.hidden, 0] = np.linspace(0, 3, shape.hidden)
        by_class = frequencies.reshape(shape.classes, shape.class_size, 1)
        network.class_bias[:] = np.log(by_class.sum(axis=1) / by_class.sum())
        network.member_bias[:] = np.log(by_class / by_class.sum(axis=1, keepdims=True))
        return network

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each sequence's natural log-likelihood. Sequences must end in ``END_SYMBOL``.

        Sequences are processed as a batch, sorted longest first. Hidden states carry over while the
        output layer is evaluated one window at a time, so memory does not depend on their lengths.
        """
        lengths = np.diff(offsets)
        starts = offsets[np.argsort(-lengths, kind="stable")]
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        state = np.zeros((self.shape.hidden, len(lengths)), self.flat.dtype)
        log_probs = np.zeros(len(symbols))
        states, positions, num_pending = [], [], 0
        for step, batch_size in enumerate(batch_sizes.tolist()):
            indices = starts[:batch_size] + step
            inputs = (
                self.input_weights
                @ self.embeddings.take(symbols[indices - 1], axis=0).T
            )
            state, *_ = self._step(inputs, state[:, :batch_size])
            states.append(state.T)
            positions.append(indices)
            num_pending += batch_size
            if num_pending >= _SCORING_WINDOW or step == len(batch_sizes) - 1:
                window = np.concatenate(positions)
                log_probs[window], _ = self._predict(
                    np.concatenate(states), symbols[window]
                )
                states, positions, num_pending = [], [], 0
        return np.add.reduceat(log_probs, offsets[:-1])

    def backpropagate(
        self, input_ids: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple:
        """Return the loss, gradient and final state for a window of (step, batch) symbol arrays."""
        hidden = self.shape.hidden
        gradient = Network(self.shape, np.zeros_like(self.flat))
        embedded = self.embeddings.take(input_ids, axis=0)
        state_mask = (input_ids != END_SYMBOL).astype(self.flat.dtype)
        states = np.empty((*input_ids.shape, hidden), self.flat.dtype)
        tape = []
        for step, inputs in enumerate(embedded):
            prev_state = state * state_mask[step]
            state, *activations = self._step(self.input_weights @ inputs.T, prev_state)
            states[step] = state.T
            tape.append((prev_state, *activations))

        log_probs, d_states = self._predict(
            states.reshape(-1, hidden), targets.ravel(), gradient
        )
        d_states = d_states.reshape(states.shape)
        d_embedded = np.empty((self.shape.embedding, *input_ids.shape), self.flat.dtype)
        d_state = np.zeros_like(state)
        d_gates = np.empty((3 * hidden, state.shape[1]), self.flat.dtype)
        d_update, d_reset, d_candidate = np.split(d_gates, 3)
        for step in reversed(range(len(tape))):
            prev_state, gates, recurrent_term, candidate = tape[step]
            d_state += d_states[step].T
            d_carry = d_state * gates[:hidden]
            np.multiply(d_state - d_carry, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_state, prev_state - candidate, out=d_update)
            np.multiply(d_candidate, recurrent_term, out=d_reset)
            d_gates[: 2 * hidden] *= gates * (1 - gates)
            gradient.input_weights += d_gates @ embedded[step]
            d_embedded[:, step] = self.input_weights.T @ d_gates
            d_candidate *= gates[hidden:]
            gradient.state_weights += d_gates @ prev_state.T
            d_state = (d_carry + self.state_weights.T @ d_gates) * state_mask[step]
        rows = input_ids.ravel().astype(np.intp)
        for column, values in enumerate(d_embedded):
            gradient.embeddings[:, column] = np.bincount(
                rows, values.ravel(), self.shape.symbols
            )
        return -log_probs.sum(), gradient.flat, state

    def train(self, streams: Iterable[np.ndarray], learning_rate: float) -> int:
        """Train one epoch with truncated backpropagation and Adam, returning the symbol count.

        Each stream of complete sequences is split into a batch of equal-length segments. The last
        segment is padded by wrapping around to the start of the stream.
        """
        first_moment = np.zeros_like(self.flat)
        second_moment = np.zeros_like(self.flat)
        window = self.shape.window
        num_updates = 0
        num_symbols = 0
        for stream in streams:
            batch_size = int(
                np.clip(len(stream) // (window * _MIN_UPDATES), 1, _MAX_LANES)
            )
            batch_shape = (batch_size, -(-len(stream) // batch_size))
            input_ids = np.resize(np.roll(stream, 1), batch_shape).T.copy()
            targets = np.resize(stream, batch_shape).T.copy()
            state = np.zeros((self.shape.hidden, batch_size), self.flat.dtype)
            for start in range(0, len(targets), window):
                steps = slice(start, start + window)
                _, gradient, state = self.backpropagate(
                    input_ids[steps], targets[steps], state
                )
                gradient /= window * batch_size
                num_updates += 1
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient * gradient - second_moment)
                denom = np.sqrt(second_moment / (1 - 0.99**num_updates)) + 0.3 / (
                    window * batch_size
                )
                self.flat -= (
                    learning_rate / (1 - 0.9**num_updates) * first_moment / denom
                )
            num_symbols += len(stream)
        return num_symbols

    def _step(self, inputs: np.ndarray, state: np.ndarray) -> tuple:
        """Run one GRU step and return the next state, gates, recurrent term and candidate state."""
        hidden = self.shape.hidden
        state_projection = self.state_weights @ state
        gates = state_projection[: 2 * hidden]
        recurrent_term = state_projection[2 * hidden :]
        gates += inputs[: 2 * hidden]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate = np.tanh(inputs[2 * hidden :] + gates[hidden:] * recurrent_term)
        return (
            candidate + gates[:hidden] * (state - candidate),
            gates,
            recurrent_term,
            candidate,
        )

    def _predict(self, states: np.ndarray, targets: np.ndarray, gradient=None) -> tuple:
        """Return the targets' log probabilities and the loss gradient with respect to ``states``.

        Output layer gradients are written to ``gradient``. If it is None, so is the state gradient.
        """
        order = np.argsort(targets, kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        states = np.ascontiguousarray(states).take(order, axis=0)
        classes, members = np.divmod(targets[order], self.shape.class_size)
        bounds = classes.searchsorted(np.arange(self.shape.classes + 1)).tolist()
        groups = [
            (c, slice(a, b))
            for c, (a, b) in enumerate(zip(bounds, bounds[1:]))
            if a < b
        ]

        class_logits = self.class_weights @ states.T
        class_logits += self.class_bias
        member_logits = np.empty((self.shape.class_size, len(states)), states.dtype)
        for c, rows in groups:
            np.add(
                self.member_weights[c] @ states[rows].T,
                self.member_bias[c],
                member_logits[:, rows],
            )
        log_probs = _softmax(class_logits, classes) + _softmax(member_logits, members)
        if gradient is None:
            return log_probs[inverse_order], None

        gradient.class_weights[:] = class_logits @ states
        gradient.class_bias[:, 0] = class_logits.sum(axis=1)
        d_states = class_logits.T @ self.class_weights
        for c, rows in groups:
            d_logits = member_logits[:, rows]
            gradient.member_weights[c] = d_logits @ states[rows]
            gradient.member_bias[c, :, 0] = d_logits.sum(axis=1)
            d_states[rows] += d_logits.T @ self.member_weights[c]
        return log_probs[inverse_order], d_states.take(inverse_order, axis=0)


def _softmax(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each column's target log probability. Overwrites ``logits`` with the loss gradient."""
    flat_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits.ravel()[flat_indices]
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    logits *= 1 / sum_exp
    logits.ravel()[flat_indices] -= 1
    return target_logits - np.log(sum_exp)
