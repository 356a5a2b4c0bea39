"""Pack documents into training sequences of a fixed length with little padding.

Method: non-negative least squares on the length histogram. A document longer than the window is
cut into full windows and a rest, so every piece is at most a window long. Shallow combinations, of
two or three lengths that fill a window, are the columns of a least-squares problem whose target is
the histogram; its solution says how often to repeat each combination. The counts are rounded, and
what is left is packed greedily, longest piece first.

Only the histogram, with one count for each length, comes to the Spark driver, and only the list of
combinations goes back. Each piece finds its sequence from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.llm import text_arrays as ta
from quotaflow.llm.tokens import encode
from quotaflow.session import store

END_OF_TEXT = 1
CLASSES = 256


def combinations(units: int) -> np.ndarray:
    """All triples of classes a >= b >= c that add up to ``units``; c may be 0."""
    return np.array([(a, b, units - a - b) for a in range(-(-units // 3), units)
                     for b in range(-(-(units - a) // 2), min(a, units - a) + 1)], np.int64)


def non_negative_least_squares(columns: np.ndarray, target: np.ndarray, rounds: int = 2000) -> np.ndarray:
    """How often to use each combination so that the classes add up to ``target`` (active sets)."""
    matrix = np.zeros((len(target), len(columns)))
    for k in range(columns.shape[1]):
        np.add.at(matrix, (columns[:, k], np.arange(len(columns))), 1.0)
    matrix[0] = 0
    x, active = np.zeros(len(columns)), np.zeros(len(columns), bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(target).max(initial=0)))
    for _ in range(rounds):
        pull = matrix.T @ (target - matrix @ x)
        pull[active] = -np.inf
        best = int(np.argmax(pull))
        if pull[best] <= tolerance:
            break
        active[best] = True
        while True:
            at = np.flatnonzero(active)
            solved = np.linalg.lstsq(matrix[:, at], target, rcond=None)[0]
            if solved.min() > 0:
                x[:] = 0
                x[at] = solved
                break
            down = solved <= 0
            step = np.min(x[at][down] / np.maximum(x[at][down] - solved[down], 1e-300))
            x[at] += step * (solved - x[at])
            x[at[down & (x[at] <= 1e-9)]] = 0
            active = x > 0
            if not active.any():
                break
    return x


class Plan:
    """Layouts of sequences and how often each is used, built against what the histogram has left."""

    def __init__(self, histogram: np.ndarray):
        self.left = histogram.copy()
        self.window = len(histogram) - 1
        self.layouts: list[tuple[int, list[int]]] = []

    def longest(self, room: int) -> int:
        """The longest length still in stock that fits, or 0."""
        stock = np.flatnonzero(self.left[1:room + 1])
        return int(stock[-1]) + 1 if len(stock) else 0

    def use(self, lengths: list[int], most: int) -> int:
        """Use a layout as often as the stock allows, up to ``most`` times."""
        kinds, each = np.unique(lengths, return_counts=True)
        times = min(most, int(np.min(self.left[kinds] // each)))
        if times:
            self.left[kinds] -= times * each
            self.layouts.append((times, lengths))
        return times

    def repeat(self, combination: np.ndarray, width: int, times: int) -> None:
        """Use a combination of classes ``times`` times, with real lengths. The last piece is the longest that fits."""
        classes = combination[combination > 0]
        while times > 0:
            lengths: list[int] = []
            for c in classes:
                last = len(lengths) == len(classes) - 1
                length = self.longest(self.window - sum(lengths) if last else int(c) * width)
                if length <= (int(c) - 1) * width:
                    break
                lengths.append(length)
                self.left[length] -= 1
            np.add.at(self.left, np.array(lengths, np.int64), 1)
            used = self.use(lengths, times) if len(lengths) == len(classes) else 0
            if not used:
                return
            times -= used

    def fill(self) -> None:
        """Pack all that is left: the longest piece, then always the longest that still fits."""
        while longest := self.longest(self.window):
            lengths, room = [longest], self.window - longest
            self.left[longest] -= 1
            while room and (nxt := self.longest(room)):
                n = min(int(self.left[nxt]), room // nxt)
                lengths += [nxt] * n
                self.left[nxt] -= n
                room -= n * nxt
            np.add.at(self.left, lengths, 1)
            self.use(lengths, int(self.left.max()))


def plan_layouts(histogram: np.ndarray) -> list[tuple[int, list[int]]]:
    """Sequence layouts for a histogram of piece lengths, as (times, lengths); every piece is used."""
    plan = Plan(histogram)
    window = plan.window
    plan.use([window], int(histogram[window]))
    width = -(-window // CLASSES)
    units = window // width
    target = np.bincount(-(-np.arange(window + 1) // width), plan.left, minlength=units + 1)[:units + 1]
    target[0] = 0
    columns = combinations(units)
    if target.any() and len(columns):
        repeats = np.floor(non_negative_least_squares(columns, target) + 0.5).astype(np.int64)
        for i in np.argsort(-repeats)[:np.count_nonzero(repeats)]:
            plan.repeat(columns[i], width, int(repeats[i]))
    plan.fill()
    return plan.layouts


def slots_of(layouts: list[tuple[int, list[int]]]) -> dict[str, np.ndarray]:
    """Where the pieces of each length go: sorted by length, with the rank of the first piece."""
    rows, sequence = [], 0
    for times, lengths in layouts:
        offset = 0
        for length in lengths:
            rows.append((length, times, sequence, offset))
            offset += length
        sequence += times
    length, times, first, offset = np.array(sorted(rows) or np.zeros((0, 4)), np.int64).reshape(-1, 4).T
    before = np.cumsum(times) - times
    new = np.append(True, length[1:] != length[:-1])[:len(length)]
    base = before[new][np.cumsum(new) - 1] if len(length) else before
    return {"length": length, "rank": before - base, "sequence": first, "offset": offset}


def cut_pieces(docs: DataFrame, id_col: str, text_col: str, tokenizer_path: str, window: int, keep_ids: bool) -> DataFrame:
    """The documents' token ids in pieces of at most a window, numbered within task and length."""

    def pieces(batches):
        seen, part = np.zeros(window + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            for lo, hi, data, offsets in ta.slices(batch.column(1)):
                ids, first = encode(tokenizer_path, data, offsets)
                size = np.diff(first) + 1
                begin = np.concatenate([[0], np.cumsum(size)])
                out = np.full(int(begin[-1]), END_OF_TEXT, "<u4")
                inside = np.ones(len(out), bool)
                inside[begin[1:] - 1] = False
                out[inside] = ids
                n = -(-size // window)
                doc = np.repeat(np.arange(hi - lo), n)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)) * window
                length = np.minimum(size[doc] - start, window)
                at = (begin[doc] + start).tolist()
                raw = [out[a:b].tobytes() for a, b in zip(at, (begin[doc] + start + length).tolist())]
                order = np.argsort(length, kind="stable")
                sizes, head = np.unique(length[order], return_index=True)
                count = np.diff(np.append(head, len(order)))
                nth = np.empty(len(order), np.int64)
                nth[order] = np.arange(len(order)) - np.repeat(head, count) + np.repeat(seen[sizes], count)
                seen[sizes] += count
                columns = [batch.column(0)[lo:hi].take(pa.array(doc)), pa.array(start), pa.array(length),
                           pa.array([zlib.crc32(x) for x in raw], pa.int64()), pa.array(size[doc]),
                           pa.array(np.full(len(doc), part, np.int64)), pa.array(nth)]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "nth"]
                if keep_ids:
                    columns.append(pa.array(raw, pa.binary()))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part long, nth long"
              + ", ids binary" * keep_ids)
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(pieces, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Give every document's tokens, with an end token each, a place in a sequence of ``window`` tokens.

    Returns one row per piece: doc_id, start, length, ids_crc32 (of the ids as little-endian unsigned
    32-bit numbers), doc_tokens, sequence_id, offset and, with ``keep_ids``, the ids in that form.
    Sequences are gapless from offset 0. A null or empty text is a single end token; repeated rows
    are packed like different documents; other columns are ignored; an empty table gives an empty one.
    """
    pieces = store(cut_pieces(docs, id_col, text_col, tokenizer_path, window, keep_ids), "pieces")
    counts = pieces.groupBy("part", "length").count()
    histogram = np.zeros(window + 1, np.int64)
    for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect():
        histogram[r["length"]] = r["n"]
    slots = slots_of(plan_layouts(histogram))
    # The longest lengths come first in key order; a combined key finds length and rank at once.
    first_of = np.searchsorted(slots["length"], np.arange(window + 2))

    def place(batches):
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            at = np.empty(len(length), np.int64)
            for n in np.unique(length):
                mine = length == n
                a, b = first_of[n], first_of[n + 1]
                at[mine] = a + np.searchsorted(slots["rank"][a:b], rank[mine], "right") - 1
            keep = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(slots["sequence"][at] + rank - slots["rank"][at]), pa.array(slots["offset"][at])],
                [*keep, "sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    kept = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * keep_ids]
    ranked = pieces.join(before, ["part", "length"]).select(*kept, (F.col("before") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
                             + ", ids binary" * keep_ids + ", sequence_id long, offset long")
