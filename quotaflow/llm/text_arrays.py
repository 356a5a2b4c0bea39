"""Whole texts as flat byte arrays, so that words, lines and windows are found and hashed with
numpy instead of one Python object per word.

Inside a task, texts arrive as Arrow columns. ``slices`` hands them on in groups of bounded size
(a text is never cut), ``spans`` finds runs of wanted bytes that stay inside one text, and the
hash functions give runs and windows 64-bit fingerprints that depend on content alone.
Fingerprints built with different seeds are independent, so two of them identify a text among
any realistic number of others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

# Bytes that end a word: the blank and the control characters from tab to carriage return.
WHITE_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over the whole value."""
    h = (h ^ (h >> np.uint64(32))) * MULTIPLIER
    return h ^ (h >> np.uint64(29))


def byte_values(seed: int) -> np.ndarray:
    """A 64-bit value for each of the 256 byte values."""
    return mix(mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(2 * seed + 3)) + np.uint64(seed))


def byte_set(excluded) -> np.ndarray:
    """A lookup table that is true for every byte but the excluded ones."""
    table = np.ones(256, bool)
    table[list(excluded)] = False
    return table


IN_WORD = byte_set(WHITE_SPACE)
IN_LINE = byte_set([0x0A])


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Groups of whole texts of about ``limit`` bytes: first and last text, bytes, offsets.

    Offsets has one entry more than the group has texts. Nulls are empty texts.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    yield from cut(np.frombuffer(texts.buffers()[2] or b"", np.uint8), offsets, limit)


def cut(data: np.ndarray, offsets: np.ndarray, limit: int = SLICE_BYTES):
    """``slices`` of texts that are already one byte array."""
    lo, last = 0, len(offsets) - 1
    while lo < last:
        hi = min(last, max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1))
        yield lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def spans(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray):
    """Maximal runs of wanted bytes within a text: starts, ends, and each text's first run.

    The last array has one entry more than there are texts.
    """
    inside = wanted[data]
    n = len(data)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:n]
    last = inside
    last[:-1] &= ~inside[1:] | edge[1:n] if n > 1 else True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """Fingerprints of byte runs."""
    return sequence_hashes(byte_values(seed)[data], starts, ends)


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of runs of 64-bit values, equal for equal runs wherever they stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(values) + 1)[starts])


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints of every run of ``length`` consecutive values."""
    n = max(len(values) - length + 1, 0)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return mix((sums[length:] - sums[:n]) * powers(INVERSE, n)) if n else sums[:0]


def rolling_minima(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of every ``length`` consecutive values."""
    n, step, least = len(values) - length + 1, 1, values
    if n <= 0:
        return values[:0]
    while 2 * step <= length:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    return np.minimum(least[:n], least[length - step:length - step + n])


def windows(counts_from: np.ndarray, length: int) -> np.ndarray:
    """Starts of all windows of ``length`` items that stay inside one text.

    ``counts_from`` holds each text's first item and, last, the number of items.
    """
    n = int(counts_from[-1])
    starts = np.ones(max(n - length + 1, 0), bool)
    if len(starts):
        cut = np.zeros(n + 1, np.int32)
        np.add.at(cut, np.maximum(counts_from[1:] - length + 1, counts_from[:-1]), 1)
        np.add.at(cut, counts_from[1:], -1)
        starts &= np.cumsum(cut)[:len(starts)] == 0
    return np.flatnonzero(starts)


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` items lie in a window of ``length`` items at one of the distinct starts."""
    change = np.zeros(n + 1, np.int32)
    change[starts] += 1
    change[starts + length] -= 1
    return np.cumsum(change[:-1]) > 0


def owners(counts_from: np.ndarray) -> np.ndarray:
    """The text number of every item."""
    return np.repeat(np.arange(len(counts_from) - 1), np.diff(counts_from))


def per_text(flags: np.ndarray, counts_from: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` over each text's items."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[counts_from[1:]] - sums[counts_from[:-1]]


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs again anywhere, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:]] = same
    again[order[:-1]] = same
    return again | before, before
