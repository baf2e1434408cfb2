"""A gated recurrent network over symbols, with a class-factored softmax, for code that runs inside tasks.

The probability of the next symbol is that of its class times that of the symbol within the class, so a
step costs about two square roots of the number of symbols. Texts are runs of symbols that end with `END`;
each starts from a zero state, with `END` as its first input.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from queueframe.llm.blocks import lengths_to_offsets

END = 0

# Streams are cut into lanes that are trained side by side: at most so many, and fewer if that leaves too few updates.
_MAX_LANES = 512
_MIN_UPDATES = 32
_SYMBOLS_SCORED_AT_ONCE = 1 << 14
_ROWS_PER_SOFTMAX = 1 << 10
# The customary decay rates and floor of Adam, and the norm to which a gradient is clipped.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_FLOOR = 1e-5
_MAX_GRADIENT_NORM = 1.0
# States lie between -1 and 1. Keeping an output's weights, and its bias, within this sum keeps its exponential finite.
_MAX_LOGIT_PART = 36.0


class Weights(NamedTuple):
    """Views of a network's parameters. The gates are update, reset and candidate; output rows end with a bias."""

    embedding: np.ndarray
    input_gates: np.ndarray
    state_gates: np.ndarray
    gate_bias: np.ndarray
    classes: np.ndarray
    symbols: np.ndarray


class _StepCache(NamedTuple):
    """What a step computed, as far as the backward pass needs it."""

    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


@dataclass(frozen=True)
class Network:
    """All `parameters` lie in one vector. Class c holds the symbols from `class_starts[c]` up to the next start."""

    parameters: np.ndarray
    class_starts: np.ndarray
    width: int

    @classmethod
    def untrained(
        cls, counts: np.ndarray, classes: int, width: int, seed: int
    ) -> Network:
        """A network that predicts each symbol by its share of the positive `counts`, whatever came before.

        Classes have equal sums of the counts' square roots, so the frequent symbols lie in small ones.
        """
        roots = lengths_to_offsets(np.ceil(np.sqrt(counts)))
        starts = np.unique(
            np.searchsorted(roots, np.linspace(0, roots[-1], classes + 1))
        )
        size = sum(
            map(math.prod, _parameter_shapes(len(counts), len(starts) - 1, width))
        )
        network = cls(np.zeros(size, np.float32), starts, width)
        weights = network.weights()
        draw = np.random.default_rng(seed)
        for matrix in (weights.embedding, weights.input_gates, weights.state_gates):
            matrix[:] = draw.normal(0, width**-0.5, matrix.shape)
        # Some units start with a short memory, and others with a long one.
        weights.gate_bias[0] = np.linspace(-2, 3, width)
        class_counts = np.add.reduceat(counts, starts[:-1])
        weights.classes[:, -1] = np.log(class_counts / counts.sum())
        weights.symbols[:, -1] = np.log(
            counts / np.repeat(class_counts, np.diff(starts))
        )
        return network

    def weights(self, vector: np.ndarray | None = None) -> Weights:
        """The parameters, or a vector of their size, by name."""
        shapes = _parameter_shapes(
            self.class_starts[-1], len(self.class_starts) - 1, self.width
        )
        ends = np.cumsum(list(map(math.prod, shapes)))
        return Weights(
            *map(
                np.reshape,
                np.split(self.parameters if vector is None else vector, ends[:-1]),
                shapes,
            )
        )

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The natural logarithm of the probability of each of some consecutive texts.

        The texts advance side by side, longest first, a window at a time. Each one's state is carried from window
        to window, so every symbol is predicted from all that came before it in its text.
        """
        order = np.argsort(-lengths, kind="stable")
        gate_inputs = self._gate_inputs()
        starts = lengths_to_offsets(lengths)[order]
        inputs = np.roll(symbols, 1)
        running = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        state = np.zeros((len(lengths), self.width), self.parameters.dtype)
        state_gates = self.weights().state_gates
        totals = np.zeros(len(lengths))
        windows = np.flatnonzero(
            np.diff(
                np.cumsum(running) // _SYMBOLS_SCORED_AT_ONCE, prepend=-1, append=-1
            )
        )
        for first, stop in pairwise(windows):
            sizes = running[first:stop]
            offsets = lengths_to_offsets(running[first:stop])
            lane = np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)
            places = starts[lane] + np.repeat(np.arange(first, stop), sizes)
            fed, states = inputs[places].astype(np.intp), []
            for start, end in pairwise(offsets.tolist()):
                state = _forward_step(
                    gate_inputs.take(fed[start:end], axis=1),
                    state[: end - start],
                    state_gates,
                ).state
                states.append(state)
            log_probabilities, _ = self._predict(
                np.concatenate(states), symbols[places]
            )
            totals += np.bincount(order[lane], log_probabilities, len(lengths))
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The gradient of a window's summed loss, which stops at the window's start, and the state at its end.

        `inputs` and `targets` have a row per step and a column per lane. A negative target counts nothing.
        """
        gradient = np.zeros_like(self.parameters)
        weights = self.weights()
        slopes = self.weights(gradient)
        gate_inputs = self._gate_inputs()
        steps = []
        restarts = [np.flatnonzero(row == END) for row in inputs]
        for row, restarting in zip(inputs, restarts, strict=True):
            state = state.copy()
            state[restarting] = 0
            steps.append(
                _forward_step(gate_inputs.take(row, axis=1), state, weights.state_gates)
            )
            state = steps[-1].state
        _, from_outputs = self._predict(
            np.concatenate([step.state for step in steps]), targets.ravel(), slopes
        )
        from_outputs = from_outputs.reshape(*inputs.shape, self.width)

        by_state = np.zeros_like(state)
        gates = np.empty((3, *state.shape), state.dtype)
        by_inputs = np.empty((self.width, *inputs.shape))
        ones = np.ones((1, len(state)), state.dtype)
        to_state, to_input = (
            matrix.transpose(0, 2, 1).copy()
            for matrix in (weights.state_gates, weights.input_gates)
        )
        for time, step in reversed(list(enumerate(steps))):
            by_state += from_outputs[time]
            kept = by_state * step.update
            by_candidate = (by_state - kept) * (1 - step.candidate * step.candidate)
            np.multiply(kept, step.before - step.state, out=gates[0])
            np.multiply(by_candidate, step.reset, out=gates[2])
            np.multiply(
                by_candidate - gates[2], step.reset * step.recalled, out=gates[1]
            )
            slopes.state_gates[:] += step.before.T @ gates
            by_state = sum(gates @ to_state, kept)
            by_state[restarts[time]] = 0
            # The input reaches the candidate past the reset gate.
            gates[2] = by_candidate
            slopes.gate_bias[:] += ones @ gates
            slopes.input_gates[:] += (
                weights.embedding.take(inputs[time], axis=0).T @ gates
            )
            by_inputs[:, time] = (gates @ to_input).sum(axis=0).T
        for unit, by_input in enumerate(by_inputs):
            slopes.embedding[:, unit] = np.bincount(
                inputs.ravel(), by_input.ravel(), len(slopes.embedding)
            )
        return gradient, state

    def _gate_inputs(self) -> np.ndarray:
        weights = self.weights()
        return weights.embedding @ weights.input_gates + weights.gate_bias

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, slopes: Weights | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """The targets' log-probabilities. With `slopes` to fill in, also the loss's gradient by the states."""
        weights = self.weights()
        n_classes = len(self.class_starts) - 1
        # Negative targets fall into a further class, which sorts last and is left out.
        class_of = np.append(
            np.repeat(np.arange(n_classes), np.diff(self.class_starts)), n_classes
        ).astype(np.uint16)
        order = np.argsort(class_of[targets], kind="stable")
        wanted = targets[order]
        hidden = np.ones((len(order), self.width + 1), states.dtype)
        classes, hidden[:, :-1] = class_of[wanted], states.take(order, axis=0)
        bounds = np.searchsorted(classes, np.arange(n_classes + 1)).tolist()
        outputs = _Outputs(
            hidden, np.zeros(len(order)), np.zeros_like(hidden) if slopes else None
        )
        for start in range(0, bounds[-1], _ROWS_PER_SOFTMAX):
            rows = slice(start, min(start + _ROWS_PER_SOFTMAX, bounds[-1]))
            outputs.add_factor(
                rows, classes[rows], weights.classes, slopes and slopes.classes
            )
        for (start, stop), (first, end) in zip(
            pairwise(bounds), pairwise(self.class_starts.tolist()), strict=True
        ):
            if start < stop and end - first > 1:
                rows = slice(start, stop)
                members = weights.symbols[first:end]
                outputs.add_factor(
                    rows,
                    wanted[rows] - first,
                    members,
                    slopes and slopes.symbols[first:end],
                )
        places = np.empty_like(order)
        places[order] = np.arange(len(order))
        return outputs.log_probabilities[places], slopes and outputs.by_hidden[
            :, :-1
        ].take(places, axis=0)


class _Outputs(NamedTuple):
    """States with a constant last unit for the biases, and the sums over the factors of their predictions."""

    hidden: np.ndarray
    log_probabilities: np.ndarray
    by_hidden: np.ndarray | None

    def add_factor(
        self,
        rows: slice,
        chosen: np.ndarray,
        matrix: np.ndarray,
        by_matrix: np.ndarray | None,
    ) -> None:
        """Add the softmax over the rows of `matrix`, of which each state should pick the `chosen` one."""
        hidden = self.hidden[rows]
        odds = hidden @ matrix.T
        total = np.exp(odds, out=odds) @ np.ones(len(matrix), odds.dtype)
        picked = np.arange(0, odds.size, len(matrix)) + chosen
        flat = odds.ravel()
        self.log_probabilities[rows] += np.log(flat[picked]) - np.log(total)
        if by_matrix is not None:
            flat[picked] -= total
            odds /= total[:, None]
            by_matrix += odds.T @ hidden
            self.by_hidden[rows] += odds @ matrix


class Trainer:
    """Trains a copy of a network by truncated backpropagation through time, with Adam."""

    def __init__(self, network: Network, window: int, learning_rate: float) -> None:
        self.network = Network(
            network.parameters.copy(), network.class_starts, network.width
        )
        self.n_symbols = 0
        self._window = window
        self._learning_rate = learning_rate
        self._updates = 0
        self._mean = np.zeros_like(network.parameters)
        self._square = np.zeros_like(network.parameters)

    def learn(self, symbols: np.ndarray) -> None:
        """Learn once from every symbol of some consecutive texts. The state, not the gradient, crosses windows."""
        lanes = int(
            np.clip(len(symbols) // (self._window * _MIN_UPDATES), 1, _MAX_LANES)
        )
        state = np.zeros((lanes, self.network.width), np.float32)
        for inputs, targets in _iter_windows(symbols, lanes, self._window):
            gradient, state = self.network.gradient(inputs, targets, state)
            self._update(gradient / (lanes * self._window))
        self.n_symbols += len(symbols)

    def _update(self, gradient: np.ndarray) -> None:
        gradient /= max(1.0, float(np.linalg.norm(gradient)) / _MAX_GRADIENT_NORM)
        self._updates += 1
        self._mean += (
            (1 - _MEAN_DECAY)
            / (1 - _MEAN_DECAY**self._updates)
            * (gradient - self._mean)
        )
        self._square += (
            (1 - _SQUARE_DECAY)
            / (1 - _SQUARE_DECAY**self._updates)
            * (gradient * gradient - self._square)
        )
        self.network.parameters[:] -= (
            self._learning_rate * self._mean / (np.sqrt(self._square) + _FLOOR)
        )
        weights = self.network.weights()
        width = self.network.width
        limits = np.append(
            np.full(width, _MAX_LOGIT_PART / width), _MAX_LOGIT_PART
        ).astype(np.float32)
        for outputs in (weights.classes, weights.symbols):
            outputs.clip(-limits, limits, out=outputs)


def _parameter_shapes(symbols: int, classes: int, width: int) -> list[tuple[int, ...]]:
    gates = [(3, width, width), (3, width, width), (3, 1, width)]
    return [(symbols, width), *gates, (classes, width + 1), (symbols, width + 1)]


def _forward_step(
    driven: np.ndarray, before: np.ndarray, state_gates: np.ndarray
) -> _StepCache:
    """One step of all lanes. It works in place, which takes half the time."""
    products = before @ state_gates
    gates = products[:2]
    gates += driven[:2]
    # The logistic function, in a form that cannot overflow.
    gates *= 0.5
    np.tanh(gates, out=gates)
    gates += 1
    gates *= 0.5
    update = products[0]
    reset = products[1]
    recalled = products[2]
    candidate = reset * recalled
    candidate += driven[2]
    state = before - np.tanh(candidate, out=candidate)
    state *= update
    state += candidate
    return _StepCache(before, update, reset, recalled, candidate, state)


def _iter_windows(
    symbols: np.ndarray, lanes: int, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    padding = (0, -len(symbols) % lanes)
    inputs, targets = (
        np.pad(stream.astype(np.intp), padding, constant_values=filler)
        .reshape(lanes, -1)
        .T.copy()
        for stream, filler in ((np.roll(symbols, 1), END), (symbols, -1))
    )
    for start in range(0, len(inputs), window):
        yield inputs[start : start + window], targets[start : start + window]
