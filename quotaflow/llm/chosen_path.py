"""Find near copies: documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Method: chosen-path join. In each run, every set picks a few of its shingles by a hash that all sets
share, so similar sets tend to pick the same ones and meet in a bucket. Buckets that are still large are
split again by further picks. In every bucket that is left, all pairs are compared, in chunks if it is large.
One run misses a similar pair with a known probability at most; runs are repeated until the target recall.

Copies are one set from the start. Buckets compare short sketches with a wide margin and yield families of
possible near copies; then each family's exact sets are compared once, in chunks if it is large. Only links of
a spanning forest and counts leave a task, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.llm import text_arrays as ta
from quotaflow.llm.components import connected, roots
from quotaflow.session import store

SHINGLE = 5
LEVELS = 3
BINS = 64
MARGIN = 0.2
BUCKET = 64
CHUNK = 1024
LINKS = "a long, b long, n long"


def runs_for(recall: float, similarity: float) -> int:
    """Runs until a pair has met with probability ``recall``, even if its bucket is split at every level."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** LEVELS))


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, sorted, and where each text's begin.

    A text with fewer than five words, but not none, has one shingle: all its words.
    """
    starts, ends, first = ta.spans(data, offsets, ta.IN_WORD)
    words = ta.span_hashes(data, starts, ends)
    size = np.diff(first)
    short = np.flatnonzero((size > 0) & (size < SHINGLE))
    at = ta.windows(first, SHINGLE)
    hashes = np.concatenate([ta.rolling_hashes(words, SHINGLE)[at], ta.sequence_hashes(words, first[short], first[short + 1])])
    text = np.concatenate([np.searchsorted(first, at, "right") - 1, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(offsets)))


def picks(sets: np.ndarray, first: np.ndarray, similarity: float, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that each non-empty set picks under one hash: on average 1 / ``similarity``, at least one."""
    size = np.diff(first)
    full = np.flatnonzero(size)
    hashed = ta.mix(sets ^ np.uint64(salt * 0x9E3779B97F4A7C15 % (1 << 64)))
    limit = np.maximum(np.minimum.reduceat(hashed, first[full]), (2.0 ** 64 / (similarity * size[full] + 1)).astype(np.uint64))
    chosen = np.flatnonzero(hashed <= np.repeat(limit, size[full]))
    return np.repeat(full, size[full])[chosen], hashed[chosen]


def describe(docs: DataFrame, similarity: float, runs: int) -> DataFrame:
    """Each document's set in short: two fingerprints, a sketch, and its picks by run and level."""

    def one(batches):
        for batch in batches:
            for lo, hi, data, offsets in ta.slices(batch.column(1)):
                sets, first = shingles(data, offsets)
                n = hi - lo
                prints = [ta.sequence_hashes(ta.mix(sets + np.uint64(k)), first[:-1], first[1:]).astype(np.int64) for k in (1, 2)]
                owner = ta.owners(first)
                least = np.full(n * BINS, np.iinfo(np.uint64).max)
                np.minimum.at(least, owner * BINS + (sets % np.uint64(BINS)).astype(np.int64), ta.mix(sets))
                sketch = np.where(least == np.iinfo(np.uint64).max, 0, 1 + least % np.uint64(255)).astype(np.uint8).reshape(n, BINS)
                columns = []
                for level in range(LEVELS):
                    found = [picks(sets, first, similarity, 1 + run * LEVELS + level) if len(sets) else (first[:0], sets[:0]) for run in range(runs)]
                    place = np.concatenate([d * runs + run for run, (d, _) in enumerate(found)])
                    order = np.argsort(place, kind="stable")
                    inner = pa.ListArray.from_arrays(pa.array(np.searchsorted(place[order], np.arange(n * runs + 1)), pa.int32()),
                                                     pa.array(np.concatenate([t for _, t in found])[order].astype(np.int64)))
                    columns.append(pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * runs, pa.int32()), inner))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[lo:hi], *map(pa.array, prints), pa.array(np.diff(first)), pa.array([x.tobytes() for x in sketch], pa.binary()), *columns],
                    ["doc_id", "print_1", "print_2", "size", "sketch", *(f"picks_{k}" for k in range(LEVELS))])

    return docs.mapInArrow(one, "doc_id long, print_1 long, print_2 long, size long, sketch binary, "
                           + ", ".join(f"picks_{k} array<array<long>>" for k in range(LEVELS)))


def in_chunks(groups: DataFrame, key: str) -> DataFrame:
    """Meetings in which all texts of a group meet, however large it is.

    ``groups`` has a row per ``key`` and text_id with the group's ``count``. A text meets its own chunk once and every other
    chunk of its group once, on side 0 or 1.
    """
    chunks = F.ceil(F.col("count") / CHUNK)
    placed = groups.withColumn("mine", F.pmod(F.xxhash64("text_id"), chunks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)))
    meeting = F.xxhash64(key, F.least("mine", "other"), F.greatest("mine", "other"))
    return placed.select("text_id", meeting.alias("meeting"), (F.col("mine") > F.col("other")).cast("long").alias("side"))


def split_buckets(texts: DataFrame, shards: int) -> DataFrame:
    """Deal the distinct texts to buckets, split the large ones by further picks, and deal the buckets to shards.

    What is still large at the last level is a crowd of sets that share almost everything. All of it meets, and a crowd
    of more than one chunk meets chunk by chunk, each meeting in a shard of its own.
    """
    # Rows carry only numbers; picks and sketches are fetched for the few that still matter.
    rows = texts.select("text_id", F.posexplode("picks_0").alias("run", "pick")).withColumn("pick", F.explode("pick"))
    rows = rows.select("text_id", "run", F.xxhash64("run", "pick").alias("bucket"))
    out = None
    for level in range(1, LEVELS + 1):
        # Stored before the join, so that Spark can split the texts of a large bucket.
        sizes = store(rows.groupBy("bucket").count().where("count > 1"), "bucket-sizes")
        sized = store(rows.join(sizes, "bucket"), "buckets")
        small = sized.where(F.col("count") <= BUCKET).select("bucket", "text_id")
        out = small if out is None else out.union(small)
        large = sized.where(F.col("count") > BUCKET)
        if level < LEVELS:
            picks = texts.select("text_id", F.col(f"picks_{level}").alias("picks"))
            rows = (large.join(picks, "text_id").withColumn("pick", F.explode(F.get("picks", "run")))
                    .select("text_id", "run", F.xxhash64("bucket", "pick").alias("bucket")))
    out = out.union(large.where(F.col("count") <= CHUNK).select("bucket", "text_id"))
    crowds = in_chunks(large.where(F.col("count") > CHUNK), "bucket").select(F.col("meeting").alias("bucket"), "text_id", F.col("meeting").alias("shard"))
    out = out.withColumn("shard", F.pmod("bucket", F.lit(shards))).union(crowds)
    return out.join(texts.select("text_id", "sketch"), "text_id")


def likely(x: np.ndarray, y: np.ndarray, similarity: float) -> np.ndarray:
    """Whether two sketches, row by row, may belong to similar sets."""
    return ((x == y) & (x > 0)).sum(1) >= (similarity - MARGIN) * ((x > 0) | (y > 0)).sum(1)


def crowd_links(text: np.ndarray, sketch: np.ndarray, similarity: float) -> tuple[list, list]:
    """Likely pairs that link a large bucket as all of its pairs would; texts linked already are not compared."""
    a, b, part = [], [], np.arange(len(text))
    for i in range(len(text)):
        other = i + 1 + np.flatnonzero(part[i + 1:] != part[i])
        near = other[likely(sketch[i:i + 1], sketch[other], similarity)]
        if len(near):
            a.append(text[near])
            b.append(np.full(len(near), text[i]))
            part[np.isin(part, part[near])] = part[i]
    return a, b


def likely_links(similarity: float):
    """Compare all sketches within each bucket; return a spanning forest of likely pairs."""

    def compare(table: pa.Table) -> pa.Table:
        bucket, text = table["bucket"].to_numpy(), table["text_id"].to_numpy()
        order = np.lexsort((text, bucket))
        bucket, text = bucket[order], text[order]
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, BINS)[order]
        a, b, step = [], [], 1
        edges = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]]))
        size = np.diff(edges)
        for k in np.flatnonzero(size > BUCKET):
            own = slice(edges[k], edges[k + 1])
            for found, more in zip((a, b), crowd_links(text[own], sketch[own], similarity)):
                found += more
        at = np.flatnonzero(np.repeat(size <= BUCKET, size))
        while len(at := at[at + step < len(text)]) and len(at := at[bucket[at] == bucket[at + step]]):
            for part in np.array_split(at, 1 + len(at) // 20_000):
                near = part[likely(sketch[part], sketch[part + step], similarity)]
                a.append(text[near])
                b.append(text[near + step])
            step += 1
        return forest(*(np.concatenate(x or [text[:0]]) for x in (a, b)))

    return compare


def forest(a: np.ndarray, b: np.ndarray) -> pa.Table:
    """Links from every node to its component's smallest."""
    found = roots(a, b)
    return pa.table({"a": pa.array(list(found), pa.int64()), "b": pa.array(list(found.values()), pa.int64()), "n": pa.array([0] * len(found), pa.int64())})


def common(x: list[np.ndarray], y: list[np.ndarray]) -> np.ndarray:
    """The sizes of all intersections between two lists of sorted sets."""
    out = np.zeros((len(x), len(y)), np.float32)
    flat = [np.concatenate(s) for s in (x, y)]
    shared = np.intersect1d(*map(np.unique, flat), assume_unique=True)
    owner = [np.repeat(np.arange(len(s)), [len(v) for v in s]) for s in (x, y)]
    spot = [np.searchsorted(shared, f) for f in flat]
    spot = [np.where(shared[np.minimum(s, len(shared) - 1)] == f, s, -1) if len(shared) else s - 1 for s, f in zip(spot, flat)]
    for begin in range(0, len(shared), 4096):
        sides = []
        for s, o, v in zip(spot, owner, (x, y)):
            inside = (s >= begin) & (s < begin + 4096)
            side = np.zeros((len(v), min(4096, len(shared) - begin)), np.float32)
            side[o[inside], s[inside] - begin] = 1
            sides.append(side)
        out += sides[0] @ sides[1].T
    return out


def exact_links(similarity: float):
    """Compare the exact sets of each meeting; return a spanning forest and each text's number of links.

    A meeting is a family, or two chunks of a large one: sides 0 and 1. Within one side every pair counts
    once, between sides only pairs across.
    """

    def compare(table: pa.Table) -> pa.Table:
        meeting, side, text = (table[c].to_numpy() for c in ("meeting", "side", "text_id"))
        order = np.lexsort((text, side, meeting))
        sets = table["shingles"]
        edges = np.append(np.flatnonzero(np.append(True, np.diff(meeting[order]) != 0)), len(order))
        out = []
        for begin, end in zip(edges[:-1], edges[1:]):
            rows = order[begin:end]
            own = [np.frombuffer(sets[int(i)].as_py(), np.uint64) for i in rows]
            split = int(np.searchsorted(side[rows], 1))
            x, y = (own, own) if split == len(rows) else (own[:split], own[split:])
            if not x or not y:
                continue
            ids = (text[rows], text[rows]) if split == len(rows) else (text[rows[:split]], text[rows[split:]])
            both = common(x, y)
            size = [np.array([len(v) for v in s], np.float32) for s in (x, y)]
            near = both >= np.float32(similarity) * (size[0][:, None] + size[1][None] - both) - 1e-3
            if split == len(rows):
                np.fill_diagonal(near, False)
            i, j = np.nonzero(near)
            out.append(forest(ids[0][i], ids[1][j]))
            for k, axis in ((0, 1), (1, 0))[:1 if split == len(rows) else 2]:
                n = near.sum(axis)
                out.append(pa.table({"a": ids[k][n > 0], "b": ids[k][n > 0], "n": n[n > 0].astype(np.int64)}))
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())])
        return pa.concat_tables([schema.empty_table(), *(t.cast(schema) for t in out)])

    return compare


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8, recall: float = 0.99) -> DataFrame:
    """Give every document the class of near copies it belongs to.

    Returns doc_id, class_id (the smallest doc_id that is linked to it, directly or through others), n_links
    (different texts with a similarity of ``similarity`` or more) and n_copies (other rows with the same
    shingles). A null text, or one without words, has no links and is a class of its own; rows
    without a number are not compared; of texts under five words only copies are linked; repeated rows are copies; other columns are ignored; an empty table gives an
    empty one.
    """
    every = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = every.where("doc_id is not null")
    described = store(describe(rows, similarity, runs_for(recall, similarity)), "sets")
    prints = ["print_1", "print_2"]
    same = described.where("size > 0").groupBy(*prints).agg(F.min("doc_id").alias("text_id"), F.count("*").alias("rows"))
    first = same.select("text_id").withColumnRenamed("text_id", "doc_id")
    texts = store(described.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "text_id"), "texts")
    shards = max(1, described.count() // 2000)
    families = connected(split_buckets(texts, shards).groupBy("shard").applyInArrow(likely_links(similarity), LINKS))

    families = store(families.withColumnRenamed("id", "text_id"), "families")
    sizes = families.groupBy("component").agg(F.count("*").alias("count"))
    placed = in_chunks(families.join(sizes, "component"), "component")

    def with_sets(batches):
        for batch in batches:
            for lo, hi, data, offsets in ta.slices(batch.column(1)):
                sets, first = shingles(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[lo:hi], pa.array([sets[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())], ["text_id", "shingles"])

    members = rows.join(families.select(F.col("text_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = members.mapInArrow(with_sets, "text_id long, shingles binary")
    met = placed.join(sets, "text_id").withColumn("shard", F.pmod("meeting", F.lit(shards)))
    links = store(met.groupBy("shard").applyInArrow(exact_links(similarity), LINKS), "near")
    classes = connected(links).withColumnRenamed("id", "text_id")
    counts = links.where("n > 0").groupBy(F.col("a").alias("text_id")).agg(F.sum("n").alias("n_links"))

    known = same.join(classes, "text_id", "left").join(counts, "text_id", "left")
    found = described.select("doc_id", *prints, "size").join(known, prints, "left")
    linked = F.col("size") > 0
    out = found.select("doc_id", F.when(linked, F.coalesce("component", "text_id")).otherwise(F.col("doc_id")).alias("class_id"),
                       F.coalesce("n_links", F.lit(0)).alias("n_links"), F.when(linked, F.col("rows") - 1).otherwise(0).alias("n_copies"))
    none = F.lit(0).cast("long")
    return out.union(every.where("doc_id is null").select("doc_id", "doc_id", none, none))
