"""Token ids of whole texts, encoding every distinct word once per worker.

Byte-level BPE tokenizers split a text before they merge bytes. A blank after a letter, digit or mark
always begins a new part, and so does a stop, comma or line end after an ASCII letter. Cutting there
leaves the ids as they are, and most parts have been seen before. Signs that special tokens are
written with, like the bar, are not cut at.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from quotaflow.llm import text_arrays as ta

KNOWN_PARTS = 1_000_000
# First bytes of characters that may be white space outside ASCII: a blank after one isn't cut at.
WIDE_SPACE_2, WIDE_SPACE_3 = (0xC2,), (0xE1, 0xE2, 0xE3)
LETTER = np.array([chr(b).isalpha() and b < 0x80 for b in range(256)])
ENDS_WORD = ~ta.byte_set(b".,;:!?\"()\t\n\r")


class Memory:
    """Ids of parts encoded before, in flat arrays ordered by the parts' fingerprints."""

    def __init__(self):
        self.keys = np.zeros(0, np.uint64)
        self.begin, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def add(self, at: np.ndarray, keys: np.ndarray, begin: np.ndarray, size: np.ndarray, ids: np.ndarray) -> None:
        """Take in new parts at their places in the order; ``ids`` holds the old ids and then the new."""
        self.keys = np.insert(self.keys, at, keys)
        self.begin, self.size = np.insert(self.begin, at, begin), np.insert(self.size, at, size)
        self.ids = ids


@lru_cache(maxsize=2)
def tokenizer_from(path: str) -> tuple[Tokenizer, Memory]:
    """The tokenizer and this worker's memory of encoded parts, kept between tasks."""
    return Tokenizer.from_file(path), Memory()


def parts_of(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the texts may be cut without changing their ids; includes the start of every text."""
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (data[1:] == 0x20) & ta.IN_WORD[data[:-1]]
    cut[2:-1] &= ~np.isin(data[:-2], WIDE_SPACE_2)
    cut[3:-1] &= ~np.isin(data[:-3], WIDE_SPACE_3)
    cut[1:-1] |= LETTER[data[:-1]] & ENDS_WORD[data[1:]]
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


def encode(path: str, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, one after the other, and where each text's ids begin."""
    tokenizer, known = tokenizer_from(path)
    starts = parts_of(data, offsets)
    ends = np.append(starts[1:], len(data))
    keys, where, which = np.unique(ta.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    at = np.searchsorted(known.keys, keys)
    new = np.append(known.keys, np.uint64(0))[at] != keys
    new |= at == len(known.keys)
    raw = data.tobytes()
    words = [raw[a:b].decode("utf-8") for a, b in zip(starts[where[new]].tolist(), ends[where[new]].tolist())]
    encoded = [x.ids for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
    begin, size = np.empty(len(keys), np.int64), np.empty(len(keys), np.int64)
    begin[~new], size[~new] = known.begin[at[~new]], known.size[at[~new]]
    size[new] = np.fromiter(map(len, encoded), np.int64, len(encoded))
    begin[new] = len(known.ids) + np.cumsum(size[new]) - size[new]
    flat = np.concatenate([known.ids, np.fromiter(chain.from_iterable(encoded), np.uint32, int(size[new].sum()))])
    if len(known.keys) < KNOWN_PARTS:
        known.add(at[new], keys[new], begin[new], size[new], flat)
    n = size[which]
    first = np.concatenate([[0], np.cumsum(n)])
    place = np.repeat(begin[which] - first[:-1], n) + np.arange(int(first[-1]))
    return flat[place], first[np.searchsorted(starts, offsets)]
