"""Windows of text that also start in an earlier document, found without sending every window.

A window is a fixed number of consecutive items (bytes or words) of one document. Two equal
windows hold the same items, hence the same *anchor*: the smallest fingerprint among the short
grams inside the window. Neighbouring windows mostly share an anchor, so a text falls into *runs*
of windows, and equal windows always lie in runs with equal anchors. That allows exact results
in three rounds of small messages between blocks of documents and shards of anchors:

1. Each block sends its anchors. Shards add them up in a count-min sketch, which can only
   overestimate, and answer which anchors may occur in several documents.
2. Each block sends the text of those runs, equal runs of a block once, with the smallest
   document. A shard compares their windows exactly and answers which ones also start in a
   document with a smaller number.
3. Each block marks the items under such windows.

A passage that a third of all documents share costs one message per block, not one per document.
Blocks have a bounded number of bytes and there are as many shards as blocks, so tasks keep their
size when the corpus grows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.llm import text_arrays as ta
from quotaflow.session import store

BLOCK_BYTES = 4 << 20
# Stands for a missing document number: such rows come after all others.
NO_NUMBER = (1 << 63) - 1
ANSWER = "block long, shard long, bits binary"

# From the anchors, documents, bytes and offsets of runs to a mark for each of their windows.
Judge = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]


@dataclass(frozen=True)
class Windows:
    """What a window is: ``length`` items, found by anchors of ``gram`` items."""

    length: int
    gram: int
    words: bool

    def items(self, data: np.ndarray, offsets: np.ndarray):
        """Each item's first byte and end, each text's first item, and each item's value."""
        if not self.words:
            at = np.arange(len(data))
            return at, at + 1, offsets, ta.byte_values(0)[data]
        starts, ends, first = ta.spans(data, offsets, ta.IN_WORD)
        return starts, ends, first, ta.span_hashes(data, starts, ends)


@dataclass
class Runs:
    """Runs of windows with one anchor, in text order, and the items they are made of."""

    anchor: np.ndarray
    text: np.ndarray
    first_item: np.ndarray
    n_windows: np.ndarray
    begin: np.ndarray
    end: np.ndarray


def find_runs(data: np.ndarray, offsets: np.ndarray, unit: Windows) -> Runs:
    """All runs of a group of texts."""
    starts, ends, first, values = unit.items(data, offsets)
    at = ta.windows(first, unit.length)
    # Minima are small numbers; mixed again, they spread evenly over the shards.
    anchors = ta.mix(ta.rolling_minima(ta.rolling_hashes(values, unit.gram), unit.length - unit.gram + 1)[at])
    text = np.searchsorted(first, at, "right") - 1
    new = np.ones(len(at), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
    head = np.flatnonzero(new)
    n = np.diff(np.append(head, len(at)))
    item = at[head]
    return Runs(anchors[head], text[head], item, n, starts[item], ends[item + n + unit.length - 2] if len(item) else item)


def normalised_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with one blank after every word and no other white space."""
    starts, ends, first = ta.spans(data, offsets, ta.IN_WORD)
    inside = ta.IN_WORD[data]
    room = np.append(data, np.uint8(32))
    keep = np.append(inside, False)
    sizes = ends - starts + 1
    out = np.full(int(sizes.sum()), 32, np.uint8)
    put = np.ones(len(out), bool)
    put[np.cumsum(sizes) - 1] = False
    out[put] = room[keep]
    return out, np.concatenate([[0], np.cumsum(sizes)])[first]


def blocks_of(docs: DataFrame, id_col: str, text_col: str, words: bool, limit: int = BLOCK_BYTES) -> DataFrame:
    """The documents in blocks of bounded size, one row each, stored in the checkpoint folder."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, bodies, held = [], [], [], 0

        def block():
            body = pa.compress(b"".join(bodies), "zstd", asbytes=True)
            size = int(sum(map(len, bodies)))
            head = np.concatenate([[size], *sizes]).astype(np.int64).tobytes()
            return pa.RecordBatch.from_pydict({"ids": [np.concatenate(ids).tobytes()], "sizes": [head], "body": [body]})

        for batch in batches:
            numbers = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for lo, hi, data, offsets in ta.slices(batch.column(1)):
                if words:
                    data, offsets = normalised_words(data, offsets)
                if held and held + len(data) > limit:
                    yield block()
                    ids, sizes, bodies, held = [], [], [], 0
                ids.append(numbers[lo:hi])
                sizes.append(np.diff(offsets))
                bodies.append(data.tobytes())
                held += len(data)
        if ids:
            yield block()

    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_NUMBER)), F.col(text_col).cast("string"))
    packed = rows.mapInArrow(pack, "ids binary, sizes binary, body binary")
    return store(packed.select(F.monotonically_increasing_id().alias("block"), "*"), "blocks")


def unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document numbers, bytes and offsets of a block."""
    sizes = np.frombuffer(row["sizes"], np.int64)
    body = pa.decompress(row["body"], int(sizes[0]), "zstd", asbytes=True) if sizes[0] else b""
    return np.frombuffer(row["ids"], np.int64), np.frombuffer(body, np.uint8), np.concatenate([[0], np.cumsum(sizes[1:])])


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One block at a time."""
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def block_runs(data: np.ndarray, offsets: np.ndarray, unit: Windows) -> Runs:
    """The runs of a whole block, worked out in slices. Items count from each slice's start."""
    parts = []
    for lo, _, piece, at in ta.cut(data, offsets):
        runs = find_runs(piece, at, unit)
        runs.text, runs.begin, runs.end = runs.text + lo, runs.begin + offsets[lo], runs.end + offsets[lo]
        parts.append(runs)
    return Runs(*(np.concatenate([getattr(p, k) for p in parts] or [np.zeros(0, np.int64)]) for k in Runs.__annotations__))


def distinct_anchors(runs: Runs, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted anchors, whether each stands in several documents here, and each run's anchor."""
    anchors, which = np.unique(runs.anchor.astype(np.uint64), return_inverse=True)
    low, high = np.full(len(anchors), np.iinfo(np.int64).max), np.full(len(anchors), np.iinfo(np.int64).min)
    np.minimum.at(low, which, ids[runs.text])
    np.maximum.at(high, which, ids[runs.text])
    return anchors, low < high, which


def shard_edges(anchors: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard begins among sorted anchors; shards are equal ranges of their upper half."""
    return np.searchsorted((anchors >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32), np.arange(shards + 1))


def low_half(anchors: np.ndarray) -> np.ndarray:
    """What tells anchors of one shard apart."""
    return anchors.astype(np.uint32)


def sketch(table: pa.Table) -> pa.Table:
    """Add up the anchors that blocks sent to one shard; answer which may have several documents.

    Each anchor has a counter in two rows and the smaller one bounds its number from above. An
    anchor that shares both counters with others is taken for a repeated one, which costs time but
    no correctness.
    """
    cells = [np.frombuffer(x.as_py(), np.uint32) for x in table["cells"]]
    twice = [np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=len(c)) for x, c in zip(table["twice"], cells)]
    touched, add = np.concatenate(cells), np.concatenate(twice) + np.int64(1)
    width = np.uint64(1 << int(8 * len(touched) + 1).bit_length())
    spots = [(touched * np.uint64(m) >> np.uint64(13)) % width for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]
    least = np.minimum(*(np.bincount(s.astype(np.int64), add, int(width))[s.astype(np.int64)] for s in spots))
    ends = np.cumsum([len(c) for c in cells])[:-1]
    bits = [np.packbits(x).tobytes() for x in np.split(least >= 2, ends)]
    return pa.table({"block": table["block"], "shard": table["shard"], "bits": pa.array(bits, pa.binary())})


def gathered(answers: DataFrame, name: str) -> DataFrame:
    """All answers to a block in one row."""
    return answers.groupBy("block").agg(F.collect_list(F.struct("shard", "bits")).alias(name))


def in_order(answers: list[dict] | None, sizes: np.ndarray) -> np.ndarray:
    """The bits that shards sent to a block; ``sizes`` has the number expected from each shard."""
    out = np.zeros(int(sizes.sum()), bool)
    ends = np.cumsum(sizes)
    for x in answers or []:
        n, end = sizes[x["shard"]], ends[x["shard"]]
        out[end - n:end] = np.unpackbits(np.frombuffer(x["bits"], np.uint8), count=n)
    return out


@dataclass
class Candidates:
    """Runs whose anchors may have several documents, and what is sent of them."""

    runs: np.ndarray
    sent: np.ndarray
    sender: np.ndarray
    edges: np.ndarray


def candidates(runs: Runs, ids: np.ndarray, data: np.ndarray, shards: int, answers) -> Candidates:
    """Choose the runs to send: of equal runs in the block, the one in the smallest document."""
    anchors, _, which = distinct_anchors(runs, ids)
    open_ = np.flatnonzero(in_order(answers, np.diff(shard_edges(anchors, shards)))[which])
    content = np.concatenate([ta.span_hashes(data[a:b], runs.begin[open_[i:j]] - a, runs.end[open_[i:j]] - a)
                              for i, j, a, b in stretches(runs, open_)] or [np.zeros(0, np.uint64)])
    anchor = runs.anchor[open_].astype(np.uint64)
    order = np.lexsort((ids[runs.text[open_]], content, anchor))
    new = np.ones(len(order), bool)
    new[1:] = (content[order[1:]] != content[order[:-1]]) | (anchor[order[1:]] != anchor[order[:-1]])
    sent = order[new]
    sender = np.empty(len(order), np.int64)
    sender[order] = np.cumsum(new) - 1
    return Candidates(open_, open_[sent], sender, shard_edges(anchor[sent], shards))


def stretches(runs: Runs, chosen: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Cut chosen runs, which are in text order, into groups that lie within about a megabyte."""
    i = 0
    while i < len(chosen):
        a = int(runs.begin[chosen[i]])
        j = max(i + 1, int(np.searchsorted(runs.begin[chosen], a + ta.SLICE_BYTES)))
        yield i, j, a, int(runs.end[chosen[i:j]].max())
        i = j


def pieces_of(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The bytes of several ranges, one after the other."""
    sizes = end - begin
    jump = np.ones(int(sizes.sum()), np.int64)
    at = np.cumsum(sizes)[:-1]
    if len(jump):
        jump[0] = begin[0]
        jump[at] = begin[1:] - end[:-1] + 1
    return data[np.cumsum(jump)]


def earlier_windows(blocks: DataFrame, shards: int, unit: Windows, judge: Judge) -> DataFrame:
    """Each block with the answers of both rounds: ``first`` and ``second``.

    ``judge`` gets the runs that met in a shard, as anchors, document numbers, bytes and offsets, and
    says for each of their windows whether it also starts in a document with a smaller number.
    """

    def send_anchors(batches):
        for row in rows_of(batches):
            ids, data, offsets = unpack(row)
            anchors, twice, _ = distinct_anchors(block_runs(data, offsets, unit), ids)
            edges = shard_edges(anchors, shards)
            own = np.flatnonzero(np.diff(edges))
            yield pa.RecordBatch.from_pydict({
                "block": [row["block"]] * len(own), "shard": own,
                "cells": [low_half(anchors[edges[s]:edges[s + 1]]).tobytes() for s in own],
                "twice": [np.packbits(twice[edges[s]:edges[s + 1]]).tobytes() for s in own]},
                pa.schema([("block", pa.int64()), ("shard", pa.int64()), ("cells", pa.binary()), ("twice", pa.binary())]))

    def send_runs(batches):
        for row in rows_of(batches):
            ids, data, offsets = unpack(row)
            runs = block_runs(data, offsets, unit)
            found = candidates(runs, ids, data, shards, row["first"])
            own = np.flatnonzero(np.diff(found.edges))
            parts = [found.sent[found.edges[s]:found.edges[s + 1]] for s in own]
            yield pa.RecordBatch.from_pydict({
                "block": [row["block"]] * len(own), "shard": own,
                "anchors": [low_half(runs.anchor[p].astype(np.uint64)).tobytes() for p in parts],
                "ids": [ids[runs.text[p]].tobytes() for p in parts],
                "sizes": [(runs.end[p] - runs.begin[p]).tobytes() for p in parts],
                "body": [pa.compress(pieces_of(data, runs.begin[p], runs.end[p]).tobytes(), "zstd", asbytes=True) for p in parts]},
                pa.schema([("block", pa.int64()), ("shard", pa.int64()), ("anchors", pa.binary()), ("ids", pa.binary()), ("sizes", pa.binary()), ("body", pa.binary())]))

    def compare(table: pa.Table) -> pa.Table:
        sizes = [np.frombuffer(x.as_py(), np.int64) for x in table["sizes"]]
        ids = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in table["ids"]])
        body = b"".join(pa.decompress(x.as_py(), int(n.sum()), "zstd", asbytes=True) for x, n in zip(table["body"], sizes))
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        data = np.frombuffer(body, np.uint8)
        anchors = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table["anchors"]])
        flags = judge(anchors, ids, data, offsets, unit.length)
        first = unit.items(data, offsets)[2]
        upto = np.concatenate([[0], np.cumsum(np.diff(first) - unit.length + 1)])[np.cumsum([len(n) for n in sizes])]
        bits = [np.packbits(x).tobytes() for x in np.split(flags, upto[:-1])]
        return pa.table({"block": table["block"], "shard": table["shard"], "bits": pa.array(bits, pa.binary())})

    cells = blocks.mapInArrow(send_anchors, "block long, shard long, cells binary, twice binary")
    first = gathered(store(cells.groupBy("shard").applyInArrow(sketch, ANSWER), "anchors"), "first")
    asked = blocks.join(first, "block", "left")
    sent = asked.mapInArrow(send_runs, "block long, shard long, anchors binary, ids binary, sizes binary, body binary")
    second = gathered(sent.groupBy("shard").applyInArrow(compare, ANSWER), "second")
    return asked.join(second, "block", "left")


def marked_items(row: dict, unit: Windows, shards: int) -> Iterator[tuple]:
    """Slices of a block with the items under windows that also start in an earlier document.

    Yields document numbers, bytes, offsets, item starts, item ends, each text's first item, and
    the marks.
    """
    ids, data, offsets = unpack(row)
    runs = block_runs(data, offsets, unit)
    found = candidates(runs, ids, data, shards, row["first"])
    n = runs.n_windows[found.sent]
    ends = np.cumsum(n)
    told = in_order(row["second"], np.diff(np.concatenate([[0], ends])[found.edges]))
    # Equal runs in later documents of the block go as a whole: the one that was sent starts earlier.
    sent = found.sent[found.sender]
    later = ids[runs.text[found.runs]] > ids[runs.text[sent]]
    size = runs.n_windows[found.runs]
    within = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    gone = told[np.repeat((ends - n)[found.sender], size) + within] | np.repeat(later, size)
    item = np.repeat(runs.first_item[found.runs], size) + within
    text = np.repeat(runs.text[found.runs], size)
    for lo, hi, piece, at in ta.cut(data, offsets):
        a, b = np.searchsorted(text, [lo, hi])
        starts, ends_, first, _ = unit.items(piece, at)
        yield ids[lo:hi], piece, at, starts, ends_, first, ta.covered(item[a:b][gone[a:b]], unit.length, len(starts))


def removed_spans(marks: np.ndarray, first: np.ndarray) -> pa.Array:
    """Maximal marked runs of each text, as structs of start and end, counted in items."""
    edge = np.zeros(len(marks) + 1, bool)
    edge[first] = True
    head, tail = marks.copy(), marks.copy()
    head[1:] &= ~marks[:-1] | edge[1:len(marks)]
    tail[:-1] &= ~marks[1:] | edge[1:len(marks)]
    a, b = np.flatnonzero(head), np.flatnonzero(tail) + 1
    at = np.searchsorted(a, first)
    base = np.repeat(first[:-1], np.diff(at))
    spans = pa.StructArray.from_arrays([pa.array(a - base), pa.array(b - base)], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), spans)


def without_repeats(docs: DataFrame, id_col: str, text_col: str, unit: Windows, judge: Judge) -> DataFrame:
    """Documents without the items under windows that also start in a document with a smaller number.

    Columns: doc_id, n_items, removed (spans of items), kept (bytes; words are joined by one blank).
    """
    blocks = blocks_of(docs, id_col, text_col, unit.words)
    shards = max(1, blocks.count())

    def keep(batches):
        for row in rows_of(batches):
            for ids, data, offsets, starts, ends, first, marks in marked_items(row, unit, shards):
                size = ends - starts + unit.words  # a word's blank goes with it
                ends_at = ta.per_text(np.where(marks, 0, size), first).cumsum()
                kept = data[np.repeat(~marks, size)].tobytes()
                begin = np.concatenate([[0], ends_at[:-1]])
                texts = [kept[a:max(a, b - unit.words)] for a, b in zip(begin.tolist(), ends_at.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(np.diff(first)), removed_spans(marks, first), pa.array(texts, pa.binary())],
                    ["doc_id", "n_items", "removed", "kept"])

    told = earlier_windows(blocks, shards, unit, judge)
    out = told.mapInArrow(keep, "doc_id long, n_items long, removed array<struct<start: long, end: long>>, kept binary")
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_NUMBER)))


def removed_items(spans: str = "removed"):
    """How many items the removed spans hold."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
