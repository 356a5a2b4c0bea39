"""Score documents by the probability that a recurrent language model gives them.

Method: a gated recurrent network with a class-factored output, trained by truncated backpropagation. Every
training document is learnt from: tasks train copies of the network on their own documents and the copies
are averaged, in a few rounds. The network reads and predicts symbols. The most frequent words are one symbol
each; every other word is spelled in pieces of a few bytes, so any word is predicted from all that precedes it
and the network keeps its size when the vocabulary grows. A word's last piece differs from the same bytes
elsewhere, so symbols can be read back in one way only. A word's probability is the mean of the network's and
that by its exact count in the corpus, which keeps words right that a small corpus shows too seldom to learn. Words
never counted share one count's part among them by their spelling, so no more than a whole is ever given out.

Counts are exchanged between blocks of documents and shards of the vocabulary, so no task holds the vocabulary.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.llm import gated_network as net
from quotaflow.llm import text_arrays as ta
from quotaflow.llm.repeats import NO_NUMBER, blocks_of, gathered, rows_of, shard_edges, unpack
from quotaflow.llm.url_filter import CAPITALS, SMALL
from quotaflow.session import store

BLOCK_BYTES = 8 << 20
# Words that are symbols of their own: at most so many, each seen often enough to be learnt as such.
FREQUENT = 4094
LEARNABLE = 200
ROUNDS = 4
# Pieces of two or more bytes; single bytes are always symbols.
PIECES = 2561
LONGEST = 5
BYTES = 512


def is_held_out(ids: np.ndarray, folds: int, fold: int) -> np.ndarray:
    """Whether a document is kept from training: by the checksum of its number."""
    return np.array([zlib.crc32(str(i).encode()) % folds == fold for i in ids.tolist()], bool)


@dataclass
class Words:
    """A block's documents: their distinct words' fingerprints and bytes, each word's place among those, each document's first word."""

    ids: np.ndarray
    distinct: np.ndarray
    text: np.ndarray
    at: np.ndarray
    which: np.ndarray
    first: np.ndarray


def block_words(row: dict) -> Words:
    """The words of a block."""
    ids, data, offsets = unpack(row)
    keys, starts, ends, first = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for lo, _, piece, at in ta.cut(data, offsets):
        begin, end, own = ta.spans(piece, at, ta.IN_WORD)
        keys.append(ta.span_hashes(piece, begin, end))
        starts.append(begin + offsets[lo])
        ends.append(end + offsets[lo])
        first.append(own[1:] + first[-1][-1])
    distinct, one, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    begin, end = np.concatenate(starts)[one], np.concatenate(ends)[one]
    text, at = joined(data, begin, end - begin)
    return Words(ids, distinct, text, at, which, np.concatenate(first))


def joined(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of values one after the other, and where each begins."""
    at = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return values[np.repeat(starts - at[:-1], sizes) + np.arange(at[-1])], at


def piece_codes(text: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A number for the piece at each byte: its length, bytes and whether it ends its word; 0 if it would leave the word."""
    stop, ends = np.arange(len(text)) + length, np.repeat(at[1:], np.diff(at))
    room, code = np.append(text, np.zeros(length, np.uint8)), np.full(len(text), length, np.int64)
    for k in range(length):
        code = code << 8 | room[k:k + len(text)]
    return np.where(stop <= ends, code << 1 | (stop == ends), 0)


def count_pieces(text: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of some words and how many symbols each would save."""
    codes, saved = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for _, _, part, own in ta.cut(text, at):
        for length in range(2, LONGEST + 1):
            found, n = np.unique(piece_codes(part, own, length), return_counts=True)
            codes.append(found[found > 0])
            saved.append(n[found > 0] * (length - 1))
    codes, which = np.unique(np.concatenate(codes), return_inverse=True)
    return codes, np.bincount(which, np.concatenate(saved), len(codes)).astype(np.int64)


def count_words(blocks: DataFrame, shards: int, folds: int, fold: int) -> DataFrame:
    """For each block and shard, how often the block's distinct words occur in all training documents.

    The first row of a shard also has its number of known words, their total and its most frequent words.
    Each row has a part of its block's pieces.
    """

    def send(batches):
        for row in rows_of(batches):
            own = block_words(row)
            words = own.distinct
            training = np.repeat(~is_held_out(own.ids, folds, fold), np.diff(own.first))
            counts = np.bincount(own.which[training], minlength=len(words))
            known = np.flatnonzero(counts)
            pieces, saved = count_pieces(*joined(own.text, own.at[known], np.diff(own.at)[known]))
            edges = shard_edges(words, shards)
            own = np.flatnonzero(np.diff(edges))
            parts = np.linspace(0, len(pieces), len(own) + 1).astype(np.int32)
            if len(own):
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([row["block"]] * len(own), pa.int64()), "shard": pa.array(own, pa.int64()),
                    "words": pa.array([words[edges[s]:edges[s + 1]].tobytes() for s in own], pa.binary()),
                    "counts": pa.array([counts[edges[s]:edges[s + 1]].tobytes() for s in own], pa.binary()),
                    "pieces": pa.ListArray.from_arrays(parts, pa.StructArray.from_arrays([pa.array(pieces), pa.array(saved)], ["piece", "saved"]))})

    def add(table: pa.Table) -> pa.Table:
        words = [np.frombuffer(x.as_py(), np.uint64) for x in table["words"]]
        counts = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in table["counts"]])
        keys, which = np.unique(np.concatenate(words), return_inverse=True)
        total = np.bincount(which, counts, len(keys)).astype(np.int64)
        bits = [x.tobytes() for x in np.split(total[which], np.cumsum([len(w) for w in words])[:-1])]
        top = np.argsort(-total, kind="stable")[:FREQUENT]
        rest = [None] * (len(words) - 1)
        frequent = [{"word": int(keys[i].astype(np.int64)), "n": int(total[i])} for i in top if total[i]]
        return pa.table({"block": table["block"], "shard": table["shard"], "bits": pa.array(bits, pa.binary()), "pieces": table["pieces"],
                         "known": pa.array([int((total > 0).sum()), *rest], pa.int64()), "total": pa.array([int(total.sum()), *rest], pa.int64()),
                         "frequent": pa.array([frequent, *rest], pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int64())])))})

    sent = blocks.mapInArrow(send, "block long, shard long, words binary, counts binary, pieces array<struct<piece: long, saved: long>>")
    return sent.groupBy("shard").applyInArrow(add, "block long, shard long, bits binary, pieces array<struct<piece: long, saved: long>>, "
                                              "known long, total long, frequent array<struct<word: long, n: long>>")


@dataclass
class Symbols:
    """What the network predicts: the end of a document, the frequent words, bytes and pieces, in this order. Both tables are sorted."""

    words: np.ndarray
    word_numbers: np.ndarray
    pieces: np.ndarray
    piece_numbers: np.ndarray

    def spell(self, text: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words in the longest known pieces from left to right, and each word's number of pieces."""
        out, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for _, _, part, own in ta.cut(text, at):
            number, step = 1 + len(self.words) + (piece_codes(part, own, 1) & (BYTES - 1)), np.ones(len(part), np.int64)
            for length in range(2, LONGEST + 1) if len(self.pieces) else ():
                codes = piece_codes(part, own, length)
                near = np.minimum(np.searchsorted(self.pieces, codes), len(self.pieces) - 1)
                hit = self.pieces[near] == codes
                number[hit], step[hit] = self.piece_numbers[near[hit]], length
            taken, here, ends = np.zeros(len(part), bool), own[:-1], own[1:]
            while len(here):
                taken[here] = True
                here = here + step[here]
                inside = here < ends
                here, ends = here[inside], ends[inside]
            out.append(number[taken])
            sizes.append(ta.per_text(taken, own))
        return np.concatenate(out), np.concatenate(sizes)

    def sequence(self, block: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The documents as symbols, with an end after each, and the first symbol of each document and each word."""
        near = np.minimum(np.searchsorted(self.words, block.distinct), max(len(self.words) - 1, 0))
        frequent = self.words[near] == block.distinct if len(self.words) else np.zeros(len(near), bool)
        rare = np.flatnonzero(~frequent)
        spelled, sizes = self.spell(*joined(block.text, block.at[rare], np.diff(block.at)[rare]))
        symbols = np.concatenate([[net.END], self.word_numbers[near[frequent]], spelled]).astype(np.int64)
        start, size = np.zeros(len(near) + 1, np.int64), np.ones(len(near) + 1, np.int64)
        start[:-1][frequent] = 1 + np.arange(frequent.sum())
        start[rare], size[rare] = 1 + frequent.sum() + np.cumsum(sizes) - sizes, sizes
        items, begins = with_ends(block.which, block.first, len(near))
        out, at = joined(symbols, start[items], size[items])
        return out, at[begins], at[:-1]


def with_ends(values: np.ndarray, first: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The words' values with ``end`` after each document, and where each document begins."""
    begins = first + np.arange(len(first))
    out, inside = np.full(int(begins[-1]), end, np.int64), np.ones(int(begins[-1]), bool)
    inside[begins[1:] - 1] = False
    out[inside] = values
    return out, begins


def chosen(first: np.ndarray, values: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The items of some texts only."""
    size = np.diff(first)
    return values[np.repeat(keep, size)], np.concatenate([[0], np.cumsum(size[keep])])


def train_network(blocks: DataFrame, weights: net.Weights, symbols: Symbols, groups: int, folds: int, fold: int) -> net.Weights:
    """Rounds of training on separate blocks and averaging. Only averages of many tasks reach the driver."""
    for turn in range(ROUNDS):
        before = weights

        def learn(batches, start=before):
            own, seen = {k: v.copy() for k, v in start.items()}, 0
            for row in rows_of(batches):
                block = block_words(row)
                words, begins, _ = symbols.sequence(block)
                words, begins = chosen(begins, words, ~is_held_out(block.ids, folds, fold))
                seen += net.train(own, words, begins) if len(words) else 0
            if seen:
                part = TaskContext.get().partitionId() % groups
                yield pa.RecordBatch.from_pydict({"part": [part], "seen": [seen], "weights": [net.pack(own)]})

        def average(table: pa.Table) -> pa.Table:
            seen = table["seen"].to_numpy()
            flat = sum(np.frombuffer(w.as_py(), np.float32) * np.float64(n) for w, n in zip(table["weights"], seen)) / seen.sum()
            return pa.table({"part": table["part"][:1], "seen": [int(seen.sum())], "weights": [flat.astype(np.float32).tobytes()]})

        schema = "part long, seen long, weights binary"
        rows = blocks.where(F.pmod(F.hash("block"), F.lit(ROUNDS)) == turn).mapInArrow(learn, schema)
        found = rows.groupBy("part").applyInArrow(average, schema).toArrow()
        if len(found):
            weights = net.unpack(average(found)["weights"][0].as_py(), before)
    return weights


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 5, fold: int = 1) -> DataFrame:
    """Learn a language model from most documents and score all of them.

    Documents whose number, as text, has a CRC-32 of ``fold`` modulo ``folds`` are held out. Letters A-Z count as
    lower case; words end at ASCII white space; each document ends with an end token. Returns doc_id, held_out,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10 probability by smoothed word
    frequency) and score (that of the model). A null or empty text is an end token; repeated rows are learnt
    from repeatedly; other columns are ignored; an empty table gives an empty one.
    """
    lower = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_NUMBER)).alias("doc_id"), F.translate(F.col(text_col).cast("string"), CAPITALS, SMALL).alias("text"))
    blocks = blocks_of(lower, "doc_id", "text", True, BLOCK_BYTES)
    shards = max(1, blocks.count())
    counted = store(count_words(blocks, shards, folds, fold), "words")
    ends = lower.where(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) != fold).count()
    sums = counted.agg(F.coalesce(F.sum("known"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    known, total = sums[0] + (ends > 0), sums[1] + ends
    top = counted.select(F.explode("frequent").alias("x")).select("x.*").where(F.col("n") >= LEARNABLE).orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    keys = np.array([r["word"] for r in top], np.int64).astype(np.uint64)
    parts = counted.select(F.explode("pieces").alias("x")).select("x.*").groupBy("piece").agg(F.sum("saved").alias("n")).orderBy(F.desc("n"), "piece").limit(PIECES).collect()
    codes = np.array([r["piece"] for r in parts], np.int64)
    order, by_code = np.argsort(keys), np.argsort(codes)
    symbols = Symbols(keys[order], 1 + order, codes[by_code], 1 + len(keys) + BYTES + by_code)
    rare, saved = total - ends - sum(r["n"] for r in top), np.array([r["n"] for r in parts], np.float64)
    counts = np.concatenate([[ends], [r["n"] for r in top], np.full(BYTES, rare / BYTES), 2 * rare * saved / max(saved.sum(), 1)])
    weights = train_network(blocks, net.new_weights(counts), symbols, math.isqrt(shards) + 1, folds, fold)

    def score(batches):
        for row in rows_of(batches):
            block = block_words(row)
            ids, distinct = block.ids, block.distinct
            sizes = np.diff(shard_edges(distinct, shards))
            edges, n = np.concatenate([[0], np.cumsum(sizes)]), np.zeros(len(distinct), np.int64)
            for x in row["counts"] or []:
                n[edges[x["shard"]]:edges[x["shard"] + 1]] = np.frombuffer(x["bits"], np.int64)
            seen, begins = with_ends(n[block.which], block.first, ends)
            base = np.log10((seen + 0.5) / (total + 0.5 * (known + 1)))
            written, starts, heads = symbols.sequence(block)
            spelled = np.add.reduceat(net.score(weights, written, starts), heads)
            counted_share = base * math.log(10) + np.where(seen > 0, 0, spelled)
            model = (np.logaddexp(spelled, counted_share) - math.log(2)) / math.log(10)
            sums = [np.add.reduceat(x, begins[:-1]) for x in (base, model)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(is_held_out(ids, folds, fold)), pa.array(np.diff(begins)), pa.array(ta.per_text(seen > 0, begins)),
                 pa.array(np.full(len(ids), total)), *map(pa.array, sums)],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    asked = blocks.join(gathered(counted, "counts"), "block", "left")
    out = asked.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_NUMBER)))
