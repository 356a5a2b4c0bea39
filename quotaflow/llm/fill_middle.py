"""Rewrite documents so that a model learns to fill in a missing middle.

A text is cut after two of its lines, drawn from its document's number, and its parts are written in another
order behind marks. Method: content-defined chunk memoization. A rolling hash cuts texts into chunks where their
own content says so, so copies and shared passages fall into the same chunks wherever they stand. A worker keeps
a summary of each chunk that it has seen, found by the chunk's whole content: its line ends, its characters and
whether it holds a mark. Adding up summaries tells in which chunk a cut lies, and only that chunk is searched.
"""

from __future__ import annotations

import hashlib
import struct
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.llm import text_arrays as ta

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
# Bytes of a UTF-8 character after its first.
CONTINUED = bytes(range(0x80, 0xC0))

ROLLING = 16
SHORTEST = 64
ONE_IN = np.uint64(256)
MEMORY = 64 << 20


class Summary(NamedTuple):
    """What is known of a chunk."""

    lines: int
    chars: int
    marked: bool


def has_mark(body: bytes) -> bool:
    return any(m in body for m in MARKS)


def n_chars(body: bytes) -> int:
    return len(body.translate(None, CONTINUED))


class Chunks(dict):
    """Summaries by the chunk's content. Begins anew when the chunks fill the memory meant for them."""

    held = 0

    def __missing__(self, body: bytes) -> Summary:
        if self.held > MEMORY:
            self.clear()
            self.held = 0
        self.held += len(body)
        self[body] = found = Summary(body.count(b"\n"), n_chars(body), has_mark(body))
        return found


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Where the content ends a chunk. Long data is hashed in parts, which also end one."""
    out = [np.zeros(0, np.int64)]
    for begin in range(0, len(data), ta.SLICE_BYTES):
        part = data[begin:begin + ta.SLICE_BYTES]
        at = np.flatnonzero(ta.rolling_hashes(ta.byte_values(0)[part], ROLLING) % ONE_IN == 0) + ROLLING
        out += [begin + at[np.diff(at, prepend=-SHORTEST) >= SHORTEST], [begin + len(part)]]
    return np.concatenate(out)


class Text:
    """A text as chunks with running sums of their line ends and characters."""

    def __init__(self, raw: bytes, ends: list[int], known: Chunks):
        self.raw, self.ends = raw, ends
        self.lines, self.chars, self.marked = [0], [0], False
        begin, before = 0, b""
        for end in ends:
            body = raw[begin:end]
            own = known[body]
            self.lines.append(self.lines[-1] + own.lines)
            self.chars.append(self.chars[-1] + own.chars)
            self.marked |= own.marked or has_mark(before + body[:2])
            begin, before = end, (before + body[-2:])[-2:]
        self.n = self.lines[-1] + (not raw.endswith(b"\n") and bool(raw))

    def after(self, line: int) -> tuple[int, int]:
        """The bytes and characters up to the end of a line; lines count from one."""
        if line > self.lines[-1]:
            return len(self.raw), self.chars[-1]
        i = bisect_left(self.lines, line)
        if not i:
            return 0, 0
        begin = at = self.ends[i - 2] if i > 1 else 0
        for _ in range(line - self.lines[i - 1]):
            at = self.raw.index(b"\n", at) + 1
        return at, self.chars[i - 1] + n_chars(self.raw[begin:at])


def rewritten(text: Text, number: int | None, seed: int, share: int, suffix_first: int) -> tuple:
    """Lines, form, characters of prefix and middle, and the new text."""
    key = f"{seed}:{'' if number is None else number}".encode()
    first, second, change, order = struct.unpack(">4I", hashlib.sha256(key).digest()[:16])
    if not text.raw or text.marked or change % 100 >= share:
        return text.n, "plain", None, None, text.raw
    cuts = sorted((first % (text.n + 1), second % (text.n + 1)))
    (a, before), (b, until) = map(text.after, cuts)
    prefix, middle, suffix = MARKS[0] + text.raw[:a], MARKS[2] + text.raw[a:b], MARKS[1] + text.raw[b:]
    if order % 100 < suffix_first:
        return text.n, "spm", before, until - before, suffix + prefix + middle
    return text.n, "psm", before, until - before, prefix + suffix + middle


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7, share: int = 100,
                   suffix_first: int = 50) -> DataFrame:
    """Cut each text into prefix, middle and suffix after whole lines and move the middle to the end.

    ``share`` percent of the texts are rewritten, ``suffix_first`` percent of those with the suffix before the
    prefix; number and ``seed`` decide. Returns doc_id, n (lines), form, prefix_chars, middle_chars and output. Form
    is psm or spm, by the order of the parts, or plain: the text as it is, which holds for empty texts and those
    that contain a mark. Null is an empty text; rows that repeat are all returned and equal numbers are drawn
    alike; a missing number counts as a number of its own; other columns are ignored; no rows give none.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Chunks()
        for batch in batches:
            numbers = batch.column(0).to_pylist()
            for lo, hi, data, offsets in ta.slices(batch.column(1)):
                ends = np.union1d(chunk_ends(data), offsets)
                edges = np.searchsorted(ends, offsets, "right")
                rows = []
                for i, number in enumerate(numbers[lo:hi]):
                    begin, own = offsets[i], ends[edges[i]:edges[i + 1]]
                    raw = data[begin:offsets[i + 1]].tobytes()
                    rows.append((number, *rewritten(Text(raw, (own - begin).tolist(), known), number, seed, share, suffix_first)))
                number, n, form, before, middle, out = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number, pa.int64()), pa.array(n, pa.int64()), pa.array(form), pa.array(before, pa.int64()),
                     pa.array(middle, pa.int64()), pa.array(out, pa.binary()).cast(pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return rows.mapInArrow(rewrite, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that was rewritten, put together from its parts."""

    def between(begin: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, end, 1), begin, -1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))).otherwise(output))
