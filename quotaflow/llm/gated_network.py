"""A gated recurrent network that predicts the next word, in numpy.

The words' numbers are ordered so that each run of ``CLASS`` numbers is a class; a word's probability is that
of its class times that within the class. Documents run side by side in lanes, one after the other, and the
state starts anew with each document and is carried from one window to the next within it.
"""

from __future__ import annotations

import heapq

import numpy as np

HIDDEN = 24
CLASS = 64
LANES = 512
WINDOW = 16
# Small corpora are learnt in fewer lanes, so that the weights change about this often at least.
CHANGES = 400
END = 0

Weights = dict[str, np.ndarray]


def new_weights(counts: np.ndarray) -> Weights:
    """Small random weights, with biases that predict each word by its frequency."""
    draw = np.random.default_rng(7)
    own = (counts + 0.5).astype(np.float64)
    whole = np.add.reduceat(own, np.arange(0, len(own), CLASS))
    return {k: v.astype(np.float32) for k, v in {
        "input": draw.normal(0, 0.1, (len(own), 3 * HIDDEN)),
        "state": draw.normal(0, 0.2, (HIDDEN, 3 * HIDDEN)),
        "classes": draw.normal(0, 0.02, (HIDDEN, len(whole))), "class_bias": np.log(whole / own.sum()),
        "words": draw.normal(0, 0.02, (len(own), HIDDEN)), "word_bias": np.log(own / np.repeat(whole, CLASS)[:len(own)])}.items()}


def pack(weights: Weights) -> bytes:
    """The weights as bytes, in the order of their names."""
    return b"".join(weights[k].tobytes() for k in sorted(weights))


def unpack(raw: bytes, like: Weights) -> Weights:
    """Weights from bytes; ``like`` has the shapes."""
    flat, out, at = np.frombuffer(raw, np.float32), {}, 0
    for k in sorted(like):
        out[k] = flat[at:at + like[k].size].reshape(like[k].shape).copy()
        at += like[k].size
    return out


class Lanes:
    """Documents dealt to lanes of about equal length, longest lane first, stored step by step.

    A step has room only for lanes that still have words, so memory follows the number of words, however long one
    document is.
    """

    def __init__(self, words: np.ndarray, first: np.ndarray, lanes: int):
        size = np.diff(first)
        lanes = min(lanes, max(1, len(size)))
        heap, lane, start = [(0, i) for i in range(lanes)], np.empty(len(size), np.int64), np.empty(len(size), np.int64)
        for d in np.argsort(-size, kind="stable").tolist():
            length, i = heapq.heappop(heap)
            lane[d], start[d] = i, length
            heapq.heappush(heap, (length + int(size[d]), i))
        lengths = np.array([x for x, _ in sorted(heap, key=lambda x: x[1])])
        order = np.argsort(-lengths, kind="stable")
        column = np.empty(lanes, np.int64)
        column[order] = np.arange(lanes)
        self.steps, self.width = int(lengths.max(initial=0)), lanes
        self.active = np.searchsorted(-lengths[order], -np.arange(self.steps), "left")
        self.begin = np.concatenate([[0], np.cumsum(self.active)])
        self.place = self.begin[np.repeat(start - first[:-1], size) + np.arange(len(words))] + np.repeat(column[lane], size)
        self.words, self.before, self.carried = np.empty(len(words), np.int32), np.empty(len(words), np.int32), np.ones((len(words), 1), np.float32)
        self.words[self.place] = words
        self.before[self.place[1:]] = words[:-1]
        heads = self.place[first[:-1]]
        self.before[heads], self.carried[heads] = END, 0

    def windows(self, words: int) -> np.ndarray:
        """Steps that begin windows of about as many words, and the end."""
        inner = np.searchsorted(self.begin, np.arange(words, self.begin[-1], words))
        return np.unique(np.concatenate([[0], inner, [self.steps]]))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + np.float32(0.5)


def run_window(w: Weights, lanes: Lanes, begin: int, end: int, h: np.ndarray, traces: list | None) -> tuple[np.ndarray, np.ndarray]:
    """States of all lanes before each word from ``begin`` to ``end``, and the last ones."""
    part = slice(lanes.begin[begin], lanes.begin[end])
    inputs, carried, at = w["input"][lanes.before[part]], lanes.carried[part], 0
    states = np.empty((len(inputs), HIDDEN), np.float32)
    for n in lanes.active[begin:end].tolist():
        h = h[:n] * carried[at:at + n]
        x, u = inputs[at:at + n], h @ w["state"]
        gates = sigmoid(x[:, :2 * HIDDEN] + u[:, :2 * HIDDEN])
        z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(x[:, 2 * HIDDEN:] + r * u[:, 2 * HIDDEN:])
        if traces is not None:
            traces.append((h, z, r, new, u[:, 2 * HIDDEN:]))
        h = new + z * (h - new)
        states[at:at + n] = h
        at += n
    return states, h


def softmax(logits: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bounded logits, their exponentials, and the rows' sums of those."""
    logits += bias
    np.minimum(logits, np.float32(60), out=logits)
    power = np.exp(logits)
    return logits, power, power @ np.ones((len(bias), 1), np.float32)


def log_probabilities(w: Weights, states: np.ndarray, words: np.ndarray, gradients: Weights | None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural logs of the words' probabilities and, with ``gradients``, those of the states."""
    order = np.argsort(words // CLASS, kind="stable")
    states, words = states[order], words[order]
    own, at = words // CLASS, np.arange(len(words))
    logits, power, whole = softmax(states @ w["classes"], w["class_bias"])
    out = logits[at, own] - np.log(whole[:, 0])
    back = None
    if gradients is not None:
        power /= whole
        power[at, own] -= 1
        gradients["classes"] += states.T @ power
        gradients["class_bias"] += power.sum(0)
        back = power @ w["classes"].T
    edges = np.searchsorted(own, np.arange(len(w["class_bias"]) + 1)).tolist()
    for c, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        if lo == hi:
            continue
        part = slice(c * CLASS, (c + 1) * CLASS)
        logits, power, whole = softmax(states[lo:hi] @ w["words"][part].T, w["word_bias"][part])
        within = at[:hi - lo], words[lo:hi] - c * CLASS
        out[lo:hi] += logits[within] - np.log(whole[:, 0])
        if gradients is not None:
            power /= whole
            power[within] -= 1
            gradients["words"][part] += power.T @ states[lo:hi]
            gradients["word_bias"][part] += power.sum(0)
            back[lo:hi] += power @ w["words"][part]
    place = np.empty_like(order)
    place[order] = at
    return out[place], None if back is None else back[place]


def go_back(w: Weights, lanes: Lanes, part: slice, traces: list, back: np.ndarray, gradients: Weights) -> None:
    """Truncated backpropagation: carry errors back to the start of the window."""
    error, at = np.zeros((0, HIDDEN), np.float32), len(back)
    before, carried, d_input = lanes.before[part], lanes.carried[part], np.empty((len(back), 3 * HIDDEN), np.float32)
    for h, z, r, new, u in reversed(traces):
        at -= len(h)
        own = slice(at, at + len(h))
        later = back[own]
        later[:len(error)] += error
        d_new = later * (1 - z) * (1 - new * new)
        d_gates = np.concatenate([later * (h - new) * z * (1 - z), d_new * u * r * (1 - r)], 1)
        d_state = np.concatenate([d_gates, d_new * r], 1)
        gradients["state"] += h.T @ d_state
        error = (later * z + d_state @ w["state"].T) * carried[own]
        d_input[own, :2 * HIDDEN], d_input[own, 2 * HIDDEN:] = d_gates, d_new
    order = np.argsort(before, kind="stable")
    words, first = np.unique(before[order], return_index=True)
    gradients["input"][words] += np.add.reduceat(d_input[order], first)


def segments(first: np.ndarray, limit: int) -> np.ndarray:
    """Where documents begin when each longer than ``limit`` is cut into parts."""
    size = np.diff(first)
    parts = -(-size // limit)
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.append(np.repeat(first[:-1], parts) + number * limit, first[-1])


def train(w: Weights, words: np.ndarray, first: np.ndarray, rate: float = 0.02) -> int:
    """One pass over some documents, changing the weights after each window; returns the words seen.

    Long documents are learnt in parts, side by side, so that all lanes are in use to the end.
    """
    width = min(LANES, 1 + len(words) // (CHANGES * WINDOW))
    lanes = Lanes(words, segments(first, max(WINDOW, len(words) // width)), width)
    h = np.zeros((lanes.width, HIDDEN), np.float32)
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for k, begin in enumerate(range(0, lanes.steps, WINDOW), 1):
        end, traces = min(lanes.steps, begin + WINDOW), []
        part = slice(lanes.begin[begin], lanes.begin[end])
        gradients = {name: np.zeros_like(v) for name, v in w.items()}
        states, h = run_window(w, lanes, begin, end, h, traces)
        _, back = log_probabilities(w, states, lanes.words[part], gradients)
        go_back(w, lanes, part, traces, back, gradients)
        step = rate * np.sqrt(1 - 0.99 ** k) / (1 - 0.9 ** k) * min(1.0, len(states) / 1000)
        for name, g in gradients.items():
            g /= len(states)
            mean[name] += 0.1 * (g - mean[name])
            square[name] += 0.01 * (g * g - square[name])
            w[name] -= np.float32(step) * mean[name] / (np.sqrt(square[name]) + 1e-6)
    return len(words)


def score(w: Weights, words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The natural log of each word's probability, given all earlier words of its document."""
    lanes = Lanes(words, first, LANES)
    out = np.zeros(len(words), np.float32)
    h = np.zeros((lanes.width, HIDDEN), np.float32)
    edges = lanes.windows(LANES * WINDOW)
    for begin, end in zip(edges[:-1], edges[1:]):
        part = slice(lanes.begin[begin], lanes.begin[end])
        states, h = run_window(w, lanes, begin, end, h, None)
        out[part] = log_probabilities(w, states, lanes.words[part], None)[0]
    return out[lanes.place].astype(np.float64)
