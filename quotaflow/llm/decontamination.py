"""Find and remove passages of benchmark items in training documents.

Method: every task builds an FM-index over its shard of the training text and looks up all benchmark
phrases in it by backward search. Documents are never shuffled. Only words that benchmarks use, in
stretches at least as long as the shortest phrase, can be part of a match, so only those are indexed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotaflow.llm import text_arrays as ta
from quotaflow.llm.fm_index import FMIndex
from quotaflow.session import store

SHARD_BYTES = 4 << 20
# Benchmark text that one pass over the documents looks for; larger benchmarks take more passes.
PASS_BYTES = 32 << 20

# Words are ASCII letters and digits and everything outside ASCII.
IN_WORD = ta.byte_set([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Phrases:
    """All windows of benchmark words, with the items that contain them."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        texts = pa.array([t for _, t in items], pa.string())
        found: dict[bytes, set[int]] = defaultdict(set)
        for lo, hi, data, offsets in ta.slices(texts):
            data = LOWER[data]
            starts, ends, first = ta.spans(data, offsets, IN_WORD)
            words = ta.span_hashes(data, starts, ends)
            for i in range(hi - lo):
                own = words[first[i]:first[i + 1]]
                for at in range(max(1, len(own) - window + 1) if len(own) else 0):
                    found[own[at:at + window].tobytes()].add(lo + i)
        self.vocabulary = np.unique(np.frombuffer(b"".join(found), np.uint64))
        self.items = [items[i][0] for i in range(len(items))]
        self.lengths = np.array([len(p) // 8 for p in found], np.int64)
        self.rows = np.zeros((len(found), int(self.lengths.max(initial=1))), np.int64)
        for row, phrase in zip(self.rows, found):
            own = np.frombuffer(phrase, np.uint64)
            row[-len(own):] = np.searchsorted(self.vocabulary, own) + 2
        members = [sorted(x) for x in found.values()]
        self.n_members = np.array([len(x) for x in members], np.int64)
        self.members = [self.items[i] for x in members for i in x]
        self.first_member = np.cumsum(self.n_members) - self.n_members

    def find(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence in a group of texts: the phrase and its first word."""
        none = np.zeros(0, np.int64)
        if not len(words) or not len(self.vocabulary):
            return none, none
        near = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[near] == words
        edge = np.zeros(len(words) + 1, bool)
        edge[first] = True
        head = known.copy()
        head[1:] &= ~known[:-1] | edge[1:len(words)]
        tail = known.copy()
        tail[:-1] &= ~known[1:] | edge[1:len(words)]
        a, b = np.flatnonzero(head), np.flatnonzero(tail) + 1
        long = b - a >= self.lengths.min()
        a, size = a[long], (b - a)[long]
        if not len(a):
            return none, none
        # The stretches one after the other, with symbol 1 behind each.
        ends = np.cumsum(size + 1)
        origin = np.arange(int(ends[-1])) + np.repeat(a - (ends - size - 1), size + 1)
        text = near[np.minimum(origin, len(words) - 1)] + 2
        text[ends - 1] = 1
        index = FMIndex(text)
        low, high = index.search(self.rows, self.lengths)
        n = high - low
        hit = np.flatnonzero(n > 0)
        which = np.repeat(hit, n[hit])
        place = np.repeat(low[hit], n[hit]) + np.arange(len(which)) - np.repeat(np.cumsum(n[hit]) - n[hit], n[hit])
        return which, origin[index.locate(place)]


def benchmark_passes(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in groups of bounded size, one at a time, so that each can go to every task."""
    rows = benchmark.where(F.col(text_col).isNotNull()).select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // PASS_BYTES
    for g in range(groups):
        yield [(r["item"], r["text"]) for r in rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(groups)) == g).distinct().collect()]


def removal_spans(hit: np.ndarray, starts: np.ndarray, first: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges to cut: neighbouring hit words are one, with what stands between them and up to the next word."""
    edge = np.zeros(len(hit) + 1, bool)
    edge[first] = True
    before, after = np.append(False, hit[:-1]) & ~edge[:-1], np.append(hit[1:], False) & ~edge[1:]
    last = np.flatnonzero(hit & ~after)
    text_end = offsets[np.searchsorted(first, last, "right")]
    following = np.append(starts, 0)[last + 1]
    return starts[hit & ~before], np.where(edge[last + 1], text_end, following)


def without_spans(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts without some byte ranges."""
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    keep = np.cumsum(change[:-1]) == 0
    at = np.concatenate([[0], np.cumsum(ta.per_text(keep, offsets))])
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data[keep])]).cast(pa.string())


def mark_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                        item_text_col: str = "text", window: int = 13, carried: list[str] | None = None) -> DataFrame:
    """Find in every whole text all windows of ``window`` words of benchmark items.

    Letters A-Z count as lower case. An item with fewer words is one window; an item without words has
    none. Returns the ``carried`` columns (doc_id unless told otherwise), n_words, n_hit (words inside an
    occurrence), items (sorted ids of the items found), contaminated (a twentieth of the words or more
    are hit) and clean_text (the text without the hit words and what follows them up to the next word; null
    where nothing is hit).
    Carried columns with the name of a result are left out. A null text has no words; repeated rows and
    repeated items change nothing; an empty table gives an empty one.
    """
    results = ["n_words", "n_hit", "items", "contaminated", "clean_text"]
    columns = [c for c in carried or ["doc_id"] if c not in results]
    found = docs.select(*columns, F.col(text_col).cast("string").alias("searched text"),
                        F.array().cast("array<long>").alias("hit words"), F.array().cast("array<string>").alias("items"),
                        F.lit(0).cast("long").alias("n_words"), F.lit(None).cast("string").alias("clean_text"))
    for turn, items in enumerate(benchmark_passes(benchmark, item_col, item_text_col)):
        # Stored between passes, so that only one group of items is held at a time.
        found = store(found, "searched") if turn else found
        found = found.mapInArrow(search_pass(Phrases(items, window), len(columns)), T.StructType(found.schema.fields))
    n_hit = F.size("hit words").cast("long")
    return found.select(*columns, "n_words", n_hit.alias("n_hit"), F.array_sort("items").alias("items"),
                        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"), "clean_text")


def search_pass(phrases: Phrases, n_carried: int):
    """A function that adds the hits of some phrases to batches of documents."""

    def search(batches):
        for batch in batches:
            names = batch.schema.names
            for lo, hi, data, offsets in ta.slices(batch.column(n_carried), SHARD_BYTES):
                part = batch.slice(lo, hi - lo)
                lower = LOWER[data]
                starts, ends, first = ta.spans(lower, offsets, IN_WORD)
                which, at = phrases.find(ta.span_hashes(lower, starts, ends), first)
                earlier = part.column(n_carried + 1)
                known = earlier.flatten().to_numpy(zero_copy_only=False) + np.repeat(first[:-1], earlier.value_lengths().to_numpy(zero_copy_only=False))
                change = np.zeros(len(starts) + 1, np.int64)
                np.add.at(change, at, 1)
                np.add.at(change, at + phrases.lengths[which], -1)
                hit = np.cumsum(change[:-1]) > 0
                hit[known.astype(np.int64)] = True
                words = np.flatnonzero(hit)
                upto = np.searchsorted(words, first)
                doc = np.searchsorted(first, at, "right") - 1
                items = part.column(n_carried + 2).to_pylist()
                for d, p in {*zip(doc.tolist(), which.tolist())}:
                    begin = int(phrases.first_member[p])
                    items[d] += phrases.members[begin:begin + int(phrases.n_members[p])]
                clean = without_spans(data, offsets, *removal_spans(hit, starts, first, offsets))
                some = pa.array(np.diff(upto) > 0)
                own = [pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(words - np.repeat(first[:-1], np.diff(upto)))),
                       pa.array([sorted(set(x)) for x in items], pa.list_(pa.string())), pa.array(np.diff(first)),
                       pa.compute.if_else(some, clean, pa.scalar(None, pa.string()))]
                yield pa.RecordBatch.from_arrays([*part.columns[:n_carried + 1], *own], names)

    return search
