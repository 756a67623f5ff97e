"""A gated recurrent language model in numpy whose output layer first names a class of words, then the word.

Sequences lie side by side in lanes, each lane holding whole sequences one after another.
A window of steps runs over all lanes at once; the state at its end enters the next
window, so a sequence of any length is read from its first token to its last. Learning
carries the state likewise and cuts off only the gradient at the window's start.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

#: Units of the hidden state, classes of words, steps in a window when learning and when scoring.
UNITS, CLASSES, LEARN_STEPS, SCORE_STEPS = 24, 45, 16, 64
#: Lanes side by side, and updates that a short text should still give when learning.
LANES, LEARN_LANES, UPDATES = 512, 128, 100
#: Rate of learning, and the squared gradient that a weight starts with.
RATE, START_MEMORY = 0.05, 1e-6


class Weights(NamedTuple):
    """`words` and `word_bias` are ordered by class; word w of class c lies between edges[c] and edges[c + 1]."""

    gates: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    words: np.ndarray
    word_bias: np.ndarray

    def pack(self) -> bytes:
        return b"".join(w.astype("<f4").tobytes() for w in self)


def class_edges(counts: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """Splits words, most frequent first, into classes that are about equally frequent."""
    share = np.cumsum(counts + 1.0) / (counts + 1.0).sum()
    own = np.minimum((share - share[0]) * classes, classes - 1).astype(int)
    return np.concatenate([[0], np.flatnonzero(np.diff(own)) + 1, [len(counts)]])


def new_weights(counts: np.ndarray, edges: np.ndarray, units: int = UNITS) -> Weights:
    """Weights that give every word its share of the counts, whatever came before."""
    rng = np.random.default_rng(1)
    mass = np.add.reduceat(counts + 1.0, edges[:-1])
    inner = np.log((counts + 1.0) / np.repeat(mass, np.diff(edges)))
    shapes = (len(counts), 3 * units), (units, 3 * units), (units, len(mass)), (len(counts), units)
    gates, recurrent, classes, words = (rng.normal(0, 0.1, s).astype(np.float32) for s in shapes)
    return Weights(gates, recurrent, 0 * classes, np.log(mass / mass.sum()).astype(np.float32), 0 * words, inner.astype(np.float32))


def unpack(data: bytes, like: Weights) -> Weights:
    flat, at, found = np.frombuffer(data, "<f4"), 0, []
    for w in like:
        found.append(flat[at:at + w.size].reshape(w.shape).copy())
        at += w.size
    return Weights(*found)


class Lanes(NamedTuple):
    """Tokens of all lanes one lane after another, the longest first, with the sequence each belongs to."""

    tokens: np.ndarray
    sequence: np.ndarray
    first: np.ndarray
    start: np.ndarray
    length: np.ndarray

    def windows(self, steps: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(places, whether they exist) for windows of steps x lanes; lanes that have ended fall away."""
        for at in range(0, int(self.length[0]) if len(self.length) else 0, steps):
            lanes = int(np.searchsorted(-self.length, -at, "left"))
            step = np.arange(at, at + steps)[:, None]
            there = step < self.length[:lanes]
            yield np.where(there, self.start[:lanes] + step, self.start[:lanes]), there


def in_lanes(tokens: np.ndarray, sizes: np.ndarray, lanes: int) -> Lanes:
    """Deals sequences, given one after another, to lanes of about equal length."""
    ends = np.cumsum(sizes)
    heap = [(0, lane) for lane in range(max(1, min(lanes, len(sizes))))]
    members: list[list[int]] = [[] for _ in heap]
    for i in np.argsort(-sizes, kind="stable").tolist():
        filled, lane = heap[0]
        members[lane].append(i)
        heapq.heapreplace(heap, (filled + int(sizes[i]), lane))
    members.sort(key=lambda own: -int(sizes[own].sum()))
    order = np.array([i for own in members for i in own], np.int64)
    length = np.array([int(sizes[own].sum()) for own in members])
    own = sizes[order]
    first = np.concatenate([[0], np.cumsum(own)[:-1]]) if len(own) else np.empty(0, np.int64)
    places = np.repeat((ends - sizes)[order] - first, own) + np.arange(own.sum())
    begins = np.zeros(len(places), bool)
    begins[first] = True
    return Lanes(tokens[places], np.repeat(order, own), begins, np.concatenate([[0], np.cumsum(length)[:-1]]), length)


class Steps(NamedTuple):
    """What the way back needs of every step: the state it began with, both gates, the new state's recurrent part and the new state.

    Units come before lanes, so that every gate is one block of memory.
    """

    before: np.ndarray
    gates: np.ndarray
    inner: np.ndarray
    new: np.ndarray


class Network:
    """The model over one set of lanes. `end` is the token that closes a sequence and stands before its first."""

    def __init__(self, weights: Weights, edges: np.ndarray, end: int):
        self.w, self.edges, self.end = weights, edges, end
        self.class_of = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        self.memory = [np.full(w.shape, START_MEMORY, np.float32) for w in weights]

    def _run(self, inputs: np.ndarray, keep: np.ndarray, state: np.ndarray, kept: int = 1) -> tuple[np.ndarray, Steps]:
        """States after every step, and the last `kept` steps."""
        lanes, units = state.shape
        states = np.empty((len(inputs), units, lanes), np.float32)
        steps = Steps(*(np.empty((kept, n * units, lanes), np.float32) for n in (1, 2, 1, 1)))
        recurrent, state = np.ascontiguousarray(self.w.recurrent.T), state.T
        for t in range(len(inputs)):
            before, gates, inner, new = (a[t % kept] for a in steps)
            np.multiply(state, keep[t], out=before)
            x, g = np.ascontiguousarray(self.w.gates[inputs[t]].T), recurrent @ before
            np.add(x[:2 * units], g[:2 * units], out=gates)
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            inner[:] = g[2 * units:]
            np.multiply(gates[:units], inner, out=new)
            new += x[2 * units:]
            np.tanh(new, out=new)
            state = np.subtract(before, new, out=states[t])
            state *= gates[units:]
            state += new
        return np.ascontiguousarray(states.transpose(0, 2, 1)), steps

    def _inputs(self, lanes: Lanes, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = lanes.first[places]
        return np.where(first, self.end, lanes.tokens[places - (places > 0)]), (~first).astype(np.float32)

    def _by_class(self, lanes: Lanes, places: np.ndarray, there: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, ...]:
        """(steps, states, tokens, their classes) of a window, ordered by class so that each class is one slice."""
        step = np.flatnonzero(there)
        own = self.class_of[lanes.tokens[places.ravel()[step]]]
        order = np.argsort(own, kind="stable")
        step = step[order]
        return step, states.reshape(-1, states.shape[2])[step], lanes.tokens[places.ravel()[step]], own[order]

    def _slices(self, own: np.ndarray) -> Iterator[tuple[slice, int, int]]:
        """(rows, first word, last word + 1) for every class of more than one word that occurs."""
        cuts = np.searchsorted(own, np.arange(len(self.edges)))
        for c in np.flatnonzero((np.diff(cuts) > 0) & (np.diff(self.edges) > 1)):
            yield slice(cuts[c], cuts[c + 1]), int(self.edges[c]), int(self.edges[c + 1])

    def score(self, lanes: Lanes, sequences: int) -> np.ndarray:
        """Natural log-likelihood of every whole sequence."""
        total = np.zeros(sequences)
        state = np.zeros((len(lanes.length), self.w.recurrent.shape[0]), np.float32)
        for places, there in lanes.windows(SCORE_STEPS):
            states, _ = self._run(*self._inputs(lanes, places), state[:places.shape[1]])
            state = states[-1]
            step, hidden, tokens, own = self._by_class(lanes, places, there, states)
            found = self._log_share(hidden @ self.w.classes + self.w.class_bias, own)
            for rows, a, b in self._slices(own):
                found[rows] += self._log_share(hidden[rows] @ self.w.words[a:b].T + self.w.word_bias[a:b], tokens[rows] - a)
            total += np.bincount(lanes.sequence[places.ravel()[step]], found, sequences)
        return total

    @staticmethod
    def _log_share(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        logits -= np.ascontiguousarray(logits.T).max(axis=0)[:, None]
        own = logits[np.arange(len(logits)), chosen]
        return own - np.log(np.exp(logits, out=logits).sum(axis=1))

    @staticmethod
    def _errors(logits: np.ndarray, chosen: np.ndarray, scale: np.float32) -> np.ndarray:
        """Gradient of the loss at the logits."""
        logits -= np.ascontiguousarray(logits.T).max(axis=0)[:, None]
        share = np.exp(logits, out=logits)
        share *= (scale / share.sum(axis=1))[:, None]
        share[np.arange(len(share)), chosen] -= scale
        return share

    def _update(self, which: int, gradient: np.ndarray, at: slice | np.ndarray = slice(None)) -> None:
        memory = self.memory[which][at] + gradient * gradient
        self.memory[which][at] = memory
        gradient *= RATE
        gradient /= np.sqrt(memory, out=memory)
        self.w[which][at] -= gradient

    def learn(self, lanes: Lanes) -> None:
        """One pass over all lanes, with an update after every window."""
        units = self.w.recurrent.shape[0]
        state = np.zeros((len(lanes.length), units), np.float32)
        for places, there in lanes.windows(LEARN_STEPS):
            inputs, keep = self._inputs(lanes, places)
            states, steps = self._run(inputs, keep, state[:places.shape[1]], len(inputs))
            state = states[-1]
            step, hidden, tokens, own = self._by_class(lanes, places, there, states)
            scale = np.float32(1 / len(tokens))
            error = self._errors(hidden @ self.w.classes + self.w.class_bias, own, scale)
            back = error @ self.w.classes.T
            updates = [(2, hidden.T @ error), (3, error.sum(axis=0))]
            d_words, d_bias = np.zeros_like(self.w.words), np.zeros_like(self.w.word_bias)
            for rows, a, b in self._slices(own):
                error = self._errors(hidden[rows] @ self.w.words[a:b].T + self.w.word_bias[a:b], tokens[rows] - a, scale)
                back[rows] += error @ self.w.words[a:b]
                np.matmul(error.T, hidden[rows], out=d_words[a:b])
                error.sum(axis=0, out=d_bias[a:b])
            wanted = np.zeros_like(states)
            wanted.reshape(-1, units)[step] = back
            d_recurrent, d_gates = self._back(steps, wanted, keep)
            flat = inputs.ravel()
            order = np.argsort(flat, kind="stable")
            cuts = np.flatnonzero(np.diff(flat[order], prepend=-1))
            for update in [*updates, (4, d_words), (5, d_bias), (1, d_recurrent)]:
                self._update(*update)
            self._update(0, np.add.reduceat(d_gates.reshape(-1, 3 * units)[order], cuts), flat[order][cuts])

    def _back(self, steps: Steps, wanted: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the recurrent weights and of every step's input, from those of the states after each step."""
        wanted, units = np.ascontiguousarray(wanted.transpose(0, 2, 1)), wanted.shape[2]
        r, z = steps.gates[:, :units], steps.gates[:, units:]
        not_r, not_z, change, slope = 1 - r, 1 - z, steps.before - steps.new, 1 - steps.new * steps.new
        d_recurrent, d_gates = np.zeros_like(self.w.recurrent), np.empty((len(wanted), 3 * units, wanted.shape[2]), np.float32)
        d_state, d_g = np.zeros_like(wanted[0]), np.empty_like(d_gates[0])
        for t in reversed(range(len(wanted))):
            d_state += wanted[t]
            d_r, d_z, d_new = d_gates[t].reshape(3, units, -1)
            np.multiply(d_state, not_z[t], out=d_new)
            d_new *= slope[t]
            np.multiply(d_new, steps.inner[t], out=d_r)
            d_r *= r[t]
            d_r *= not_r[t]
            np.multiply(d_state, change[t], out=d_z)
            d_z *= z[t]
            d_z *= not_z[t]
            d_g[:2 * units] = d_gates[t, :2 * units]
            np.multiply(d_new, r[t], out=d_g[2 * units:])
            d_recurrent += steps.before[t] @ d_g.T
            d_state *= z[t]
            d_state += self.w.recurrent @ d_g
            d_state *= keep[t]
        return d_recurrent, np.ascontiguousarray(d_gates.transpose(0, 2, 1))


def learning_lanes(tokens: int) -> int:
    """Lanes for a pass over this many tokens: few enough for a hundred updates."""
    return int(np.clip(tokens // (LEARN_STEPS * UPDATES), 4, LEARN_LANES))
