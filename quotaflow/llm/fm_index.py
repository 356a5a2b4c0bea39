"""A full-text index over a sequence of small numbers.

The text's suffixes are sorted and the symbols before them are kept in a wavelet matrix. Phrases are
found from their last symbol to their first, all at once; positions come from a sample of the suffix
array and as many steps back through the text as the next sampled position is away.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def suffix_array(text: np.ndarray) -> np.ndarray:
    """All suffixes in order, by prefix doubling. A suffix that ends sorts before one that goes on."""
    rank, step = np.unique(text, return_inverse=True)[1].astype(np.int64) + 1, 1
    order = np.argsort(rank, kind="stable")
    while len(text) > 1:
        behind = np.zeros(len(text), np.int64)
        behind[:-step] = rank[step:]
        key = rank * (len(text) + 1) + behind
        order = np.argsort(key, kind="stable")
        new = np.ones(len(text), np.int64)
        new[1:] = key[order[1:]] != key[order[:-1]]
        rank[order] = np.cumsum(new)
        step *= 2
        if rank[order[-1]] == len(text) or step >= len(text):
            break
    return order


class FMIndex:
    """An index of ``text``, whose symbols are 1 or more; 0 is added as its end."""

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0)
        suffixes = suffix_array(text)
        before = text[suffixes - 1]
        self.symbols = int(text.max()) + 1
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=self.symbols))])
        self.levels = []
        for bit in reversed(range(max(1, (self.symbols - 1).bit_length()))):
            ones = (before >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]), int(len(ones) - ones.sum())))
            before = np.concatenate([before[~ones], before[ones]])
        self.begin = self._down(np.arange(self.symbols), np.zeros(self.symbols, np.int64))
        self.sampled = suffixes % SAMPLE == 0
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = suffixes[self.sampled]

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follow positions through the levels along the bits of their symbols."""
        for bit, ones, zeros in self.levels:
            before = ones[at]
            at = np.where(symbol >> bit & 1, zeros + before, at - before)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before a place."""
        return self._down(symbol, at) - self.begin[symbol]

    def back(self, at: np.ndarray) -> np.ndarray:
        """The places of the suffixes that start one symbol earlier."""
        symbol = np.zeros(len(at), np.int64)
        for bit, ones, zeros in self.levels:
            before = ones[at]
            one = ones[at + 1] > before
            symbol |= one.astype(np.int64) << bit
            at = np.where(one, zeros + before, at - before)
        return self.first[symbol] + at - self.begin[symbol]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each phrase. Phrases are rows, flush right."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.first[-1])
        phrases = np.where(phrases < self.symbols, phrases, 0)
        for k in range(1, phrases.shape[1] + 1):
            on = np.flatnonzero((lengths >= k) & (high > low))
            symbol = phrases[on, -k]
            low[on] = self.first[symbol] + self.rank(symbol, low[on])
            high[on] = np.where(symbol > 0, self.first[symbol] + self.rank(symbol, high[on]), low[on])
        return low, high

    def locate(self, at: np.ndarray) -> np.ndarray:
        """The positions in the text of suffixes given by their place in the order."""
        at, out, steps = at.copy(), np.empty(len(at), np.int64), 0
        todo = np.arange(len(at))
        while len(todo):
            done = self.sampled[at[todo]]
            found = todo[done]
            out[found] = self.samples[self.sample_rank[at[found]]] + steps
            todo = todo[~done]
            at[todo] = self.back(at[todo])
            steps += 1
        return out
