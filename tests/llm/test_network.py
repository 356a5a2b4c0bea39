"""The recurrent network against a plain loop, and its memory."""

import numpy as np
import pytest

from quotaflow.llm import gated_network as net


def plain_scores(w, words):
    """One document, word by word."""
    h, out, before = np.zeros(net.HIDDEN), [], net.END
    size, weights = net.HIDDEN, {k: v.astype(np.float64) for k, v in w.items()}
    for i, word in enumerate(words):
        x, u = weights["input"][before], h @ weights["state"]
        z, r = (1 / (1 + np.exp(-(x + u)[k * size:(k + 1) * size])) for k in (0, 1))
        new = np.tanh(x[2 * size:] + r * u[2 * size:])
        h = z * h + (1 - z) * new
        own, part = word // net.CLASS, slice(word // net.CLASS * net.CLASS, (word // net.CLASS + 1) * net.CLASS)
        classes = h @ weights["classes"] + weights["class_bias"]
        inside = weights["words"][part] @ h + weights["word_bias"][part]
        out.append(classes[own] - np.log(np.exp(classes).sum()) + inside[word % net.CLASS] - np.log(np.exp(inside).sum()))
        before = word
    return out


def documents(sizes, n_words=150):
    draw = np.random.default_rng(6)
    words = [np.append(draw.zipf(1.3, n - 1) % (n_words - 1) + 1, net.END) for n in sizes]
    return np.concatenate(words), np.concatenate([[0], np.cumsum(sizes)])


def test_scores_equal_a_plain_loop():
    words, first = documents([1, 2, 3000, 1, 40, *range(5, 700)])
    weights = net.new_weights(np.bincount(words, minlength=150).astype(float))
    before = net.score(weights, words, first).sum()
    assert net.train(weights, words, first) == len(words)
    got = net.score(weights, words, first)
    assert got.sum() > before
    for d in (0, 1, 2, 3, 4, 300, 698):
        assert got[first[d]:first[d + 1]] == pytest.approx(plain_scores(weights, words[first[d]:first[d + 1]]), abs=1e-3)


def test_one_very_long_document_takes_no_room_in_other_lanes():
    words, first = documents([300_000, *[3] * 2000])
    lanes = net.Lanes(words, first, net.LANES)
    assert sum(v.nbytes for v in vars(lanes).values() if isinstance(v, np.ndarray)) < 50 * len(words)
    assert (lanes.words[lanes.place] == words).all()


def test_training_parts_cover_long_documents():
    assert net.segments(np.array([0, 10, 12, 13]), 4).tolist() == [0, 4, 8, 10, 12, 13]
