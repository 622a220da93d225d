"""A GRU (Cho et al., 2014) with a class-factored softmax (Goodman, 2001) that runs within a single task.

Symbols are integer ids, and symbol s is member ``s % class_size`` of class ``s // class_size``. Sequences are batched,
one per lane (batch slot). Arrays have shape (steps, units, lanes), so that each gate is contiguous in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import prod
from typing import NamedTuple

import numpy as np

from marketsignals.llm.arrays import lengths_to_offsets, run_starts

_SCORING_BATCH_SIZE = 8192
_MAX_SCORING_LANES = 512
_MAX_SCORING_STEPS = 256


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions and the end-of-sequence symbol, which resets the hidden state."""

    units: int
    classes: int
    class_size: int
    end: int


class _ForwardCache(NamedTuple):
    """Activations from the forward pass over a window, cached for the backward pass."""

    embedded: np.ndarray
    goes_on: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    before: np.ndarray
    after: np.ndarray


def _softmax_in_place(
    logits: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Overwrite logits with unnormalized probabilities. Return each column's target log probability and sum."""
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(len(targets))]
    totals = np.exp(logits, out=logits).sum(axis=0)
    return target_logits - np.log(totals), totals


class Network:
    """A GRU whose weights are views of a flat ``parameters`` vector. Each output layer's last column is its bias."""

    def __init__(
        self, shape: NetworkShape, parameters: np.ndarray | None = None
    ) -> None:
        units = shape.units
        vocab_size = shape.classes * shape.class_size
        weight_shapes = [
            (vocab_size, units),
            (3 * units, units),
            (3 * units, units),
            (shape.classes, units + 1),
        ]
        weight_shapes.append((shape.classes, shape.class_size, units + 1))
        ends = np.cumsum([prod(weight_shape) for weight_shape in weight_shapes])
        self.shape = shape
        self.parameters = (
            np.zeros(ends[-1], np.float32) if parameters is None else parameters
        )
        views = map(np.reshape, np.split(self.parameters, ends[:-1]), weight_shapes)
        (
            self.embedding,
            self.from_input,
            self.from_state,
            self.to_class,
            self.to_member,
        ) = views

    @classmethod
    def initial(cls, shape: NetworkShape, frequencies: np.ndarray) -> Network:
        """Initialize the GRU weights randomly and the output biases from symbol frequencies, which must be positive."""
        network = cls(shape)
        rng = np.random.default_rng(0)
        network.embedding[:] = rng.normal(scale=0.3, size=network.embedding.shape)
        for weights in (network.from_input, network.from_state):
            weights[:] = rng.normal(
                scale=0.5 / np.sqrt(shape.units), size=weights.shape
            )
        # A constant input acts as the gate bias, initialized so that the units' time scales range from long to short.
        network.embedding[:, 0] = 1
        network.from_input[: shape.units, 0] = np.linspace(-2, 0.5, shape.units)
        unigram_probs = (
            frequencies.reshape(shape.classes, shape.class_size) / frequencies.sum()
        )
        network.to_class[:, -1] = np.log(unigram_probs.sum(axis=1))
        network.to_member[:, :, -1] = np.log(
            unigram_probs / unigram_probs.sum(axis=1, keepdims=True)
        )
        return network

    def _forward(self, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
        units = self.shape.units
        embedded = self.embedding.take(inputs, axis=0)
        state_mask = (inputs != self.shape.end).astype(state.dtype)
        gates = self.from_input @ embedded.transpose(0, 2, 1)
        h_projections, (h_in, h_out) = np.empty_like(gates), np.empty(
            (2, len(inputs), *state.shape), state.dtype
        )
        for step in range(len(inputs)):
            h_prev = np.multiply(state, state_mask[step], out=h_in[step])
            h_projection = np.matmul(self.from_state, h_prev, out=h_projections[step])
            update_and_reset = gates[step, : 2 * units]
            candidate = gates[step, 2 * units :]
            update_and_reset += h_projection[: 2 * units]
            np.tanh(update_and_reset, out=update_and_reset)
            update_and_reset *= 0.5
            update_and_reset += 0.5
            candidate += update_and_reset[units:] * h_projection[2 * units :]
            state = np.subtract(
                np.tanh(candidate, out=candidate), h_prev, out=h_out[step]
            )
            state *= update_and_reset[:units]
            state += h_prev
        return _ForwardCache(embedded, state_mask, gates, h_projections, h_in, h_out)

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, gradient: Network | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Compute the log probability of each target.

        If ``gradient`` is given, fill in its output layers and also return the loss gradient with respect to
        ``states``. Targets are sorted by class, so that each class's member weights apply only to its own targets.
        """
        classes, members = np.divmod(targets.ravel(), self.shape.class_size)
        order = np.argsort(classes.astype(np.int16), kind="stable")
        classes, members, inverse_order = (
            classes[order],
            members[order],
            np.empty_like(order),
        )
        inverse_order[order] = np.arange(len(order))
        inputs = np.ones((*targets.shape, self.shape.units + 1), states.dtype)
        inputs[:, :, :-1] = states.transpose(0, 2, 1)
        inputs = inputs.reshape(len(order), -1).take(order, axis=0)
        spans = [
            (classes[a], slice(a, b))
            for a, b in pairwise([*run_starts(classes).tolist(), len(order)])
        ]

        class_scores = self.to_class @ inputs.T
        member_scores = np.empty((self.shape.class_size, len(order)), states.dtype)
        for class_id, span in spans:
            np.matmul(
                self.to_member[class_id], inputs[span].T, out=member_scores[:, span]
            )
        class_log_probs, class_totals = _softmax_in_place(class_scores, classes)
        member_log_probs, member_totals = _softmax_in_place(member_scores, members)
        log_probs = (class_log_probs + member_log_probs)[inverse_order].reshape(
            targets.shape
        )
        if gradient is None:
            return log_probs, None

        for scores, totals, labels in (
            (class_scores, class_totals, classes),
            (member_scores, member_totals, members),
        ):
            scores *= 1 / totals
            scores[labels, np.arange(len(labels))] -= 1
        gradient.to_class[:] = class_scores @ inputs
        grad_states = class_scores.T @ self.to_class
        for class_id, span in spans:
            gradient.to_member[class_id] = member_scores[:, span] @ inputs[span]
            grad_states[span] += member_scores[:, span].T @ self.to_member[class_id]
        grad_states = grad_states.take(inverse_order, axis=0).reshape(
            *targets.shape, -1
        )[:, :, :-1]
        return log_probs, np.ascontiguousarray(grad_states.transpose(0, 2, 1))

    def differentiate(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Backpropagate through one window. Return the summed loss, the gradient and the final hidden state."""
        units = self.shape.units
        gradient = Network(self.shape, np.zeros_like(self.parameters))
        cache = self._forward(inputs, state)
        log_probs, grad_states = self._predict(cache.after, targets, gradient)
        grad_next = np.zeros_like(state)
        grad_embedded = np.empty_like(cache.embedded)
        grad_gates = np.empty_like(cache.gates[0])
        for step in reversed(range(len(inputs))):
            gates = cache.gates[step]
            h_prev = cache.before[step]
            grad_state = grad_states[step] + grad_next
            update = gates[:units]
            reset = gates[units : 2 * units]
            candidate = gates[2 * units :]
            gated_grad = grad_state * update
            grad_candidate = np.multiply(
                gated_grad, 1 - candidate * candidate, out=grad_gates[2 * units :]
            )
            np.multiply(grad_state, candidate - h_prev, out=grad_gates[:units])
            np.multiply(
                grad_candidate,
                cache.recalled[step, 2 * units :],
                out=grad_gates[units : 2 * units],
            )
            grad_gates[: 2 * units] *= gates[: 2 * units] * (2 - 2 * gates[: 2 * units])
            gradient.from_input += grad_gates @ cache.embedded[step]
            np.matmul(grad_gates.T, self.from_input, out=grad_embedded[step])
            grad_candidate *= reset
            gradient.from_state += grad_gates @ h_prev.T
            grad_next = (
                self.from_state.T @ grad_gates + grad_state - gated_grad
            ) * cache.goes_on[step]
        flat_indices = (
            inputs.reshape(-1, 1).astype(np.int64) * units + np.arange(units)
        ).ravel()
        np.add.at(gradient.embedding.reshape(-1), flat_indices, grad_embedded.ravel())
        return (
            -float(log_probs.sum(dtype=np.float64)),
            gradient.parameters,
            cache.after[-1],
        )

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each sequence. Each must include its end-of-sequence symbol.

        Sequences are scored window by window, one per lane, with the hidden state carried over. When one ends, its
        lane is reassigned to the longest pending sequence.
        """
        offsets = lengths_to_offsets(lengths)
        inputs = np.roll(symbols, 1)
        positions = offsets[:-1].copy()
        totals = np.zeros(len(lengths))
        pending = np.argsort(-lengths, kind="stable")
        active = np.empty(0, np.int64)
        state = np.zeros((self.shape.units, 0), self.parameters.dtype)
        while len(pending) or len(active):
            scheduled, pending = np.split(pending, [_MAX_SCORING_LANES - len(active)])
            active = np.concatenate([active, scheduled])
            state = np.pad(state, ((0, 0), (0, len(scheduled))))
            ends = offsets[active + 1]
            steps = min(
                _MAX_SCORING_STEPS,
                _SCORING_BATCH_SIZE // len(active),
                (ends - positions[active]).max(),
            )
            window = positions[active] + np.arange(steps)[:, None]
            cache = self._forward(inputs.take(window, mode="clip"), state)
            log_probs, _ = self._predict(cache.after, symbols.take(window, mode="clip"))
            totals[active] += (log_probs * (window < ends)).sum(
                axis=0, dtype=np.float64
            )
            positions[active] += steps
            unfinished = positions[active] < ends
            active = active[unfinished]
            state = cache.after[-1][:, unfinished]
        return totals


class Trainer:
    """Adam (Kingma and Ba, 2015) with truncated BPTT: the hidden state carries across windows, but gradients do not."""

    def __init__(
        self,
        network: Network,
        learning_rate: float,
        window: int,
        max_lanes: int,
        min_updates: int,
    ) -> None:
        self.network = network
        self.rate = learning_rate
        self.window = window
        self.max_lanes = max_lanes
        self.min_updates = min_updates
        self.mean = np.zeros_like(network.parameters)
        self.square = np.zeros_like(network.parameters)
        self.updates = 0

    def _windows(
        self, symbols: np.ndarray, n_lanes: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Split concatenated sequences into equal lanes, wrapping around to pad, and yield input and target windows."""
        steps = -(-len(symbols) // n_lanes)
        for start in range(0, steps, self.window):
            positions = np.arange(start, min(start + self.window, steps))[
                :, None
            ] + steps * np.arange(n_lanes)
            yield symbols.take(positions - 1, mode="wrap"), symbols.take(
                positions, mode="wrap"
            )

    def learn(self, symbols: np.ndarray) -> None:
        """Train for one pass over complete sequences. Small inputs use fewer lanes to still get enough updates."""
        n_lanes = max(
            1, min(self.max_lanes, len(symbols) // (self.window * self.min_updates))
        )
        state = np.zeros((self.network.shape.units, n_lanes), np.float32)
        # Smaller batches give noisier gradients, so scale down the learning rate.
        learning_rate = self.rate * (n_lanes / self.max_lanes) ** 0.25
        for inputs, targets in self._windows(symbols, n_lanes):
            _, gradient, state = self.network.differentiate(inputs, targets, state)
            # The epsilon keeps the moment estimates of unused weights from decaying into slow subnormal floats.
            gradient = gradient * np.float32(1 / (n_lanes * self.window)) + np.float32(
                1e-15
            )
            self.updates += 1
            self.mean += 0.1 * (gradient - self.mean)
            self.square += 0.01 * (gradient * gradient - self.square)
            step_size = (
                learning_rate
                * (1 - 0.99**self.updates) ** 0.5
                / (1 - 0.9**self.updates)
            )
            self.network.parameters -= (
                step_size * self.mean / (np.sqrt(self.square) + 1e-5)
            )
