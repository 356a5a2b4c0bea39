"""How differently the sources of a language use words.

Method: duplicate-text collapse. Equal texts of a language become one row with the number of copies in each
source, and each is tokenized once; its terms then count for every copy. Sources are compared on the terms that
either of them has: all others have the same share within a source, so they are a product and not a sum.
Shares are whole billionths, so sums are exact in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.llm import text_arrays as ta
from quotaflow.session import store

# ASCII letters and all other characters outside ASCII.
IN_TERM = ta.byte_set([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
# Terms times sources that are compared in one task.
CELLS = 1 << 16
# Counts of this many terms are added up within a task before they are sent.
ROWS = 1 << 20
# Stands for a group as a whole among its terms.
GROUP = ""


def terms_of(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct terms of some texts, which of them each term is, and each text's first term."""
    starts, ends, first = ta.spans(data, offsets, IN_TERM)
    at = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    body = LOWER[data[IN_TERM[data]]]
    found = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(at), pa.py_buffer(body)).dictionary_encode()
    return found.dictionary, found.indices.to_numpy(), first


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each language and source: the documents that have a term, and its occurrences."""
    for batch in batches:
        lang = batch["lang"].dictionary_encode()
        for lo, hi, data, offsets in ta.slices(batch["text"], 2 * ta.SLICE_BYTES):
            terms, which, first = terms_of(data, offsets)
            copies = batch["copies"].slice(lo, hi - lo)
            n_copies, held = pc.list_value_length(copies).to_numpy(), pc.list_flatten(copies)
            source, n = pc.struct_field(held, "source").dictionary_encode(), pc.struct_field(held, "n").to_numpy()
            width = len(source.dictionary)
            group = np.repeat(lang.indices.to_numpy()[lo:hi], n_copies).astype(np.int64) * width + source.indices.to_numpy()
            # A row for each distinct term of a text, and one more for the text itself; then one for each source that has the text.
            pairs, times = np.unique(ta.owners(first) * (len(terms) + 1) + which, return_counts=True)
            text, term = np.divmod(np.concatenate([pairs, np.arange(hi - lo) * (len(terms) + 1) + len(terms)]), len(terms) + 1)
            times = np.concatenate([times, np.zeros(hi - lo, np.int64)])
            size = n_copies[text]
            begin = np.cumsum(n_copies) - n_copies
            copy = np.repeat(begin[text] - np.cumsum(size) + size, size) + np.arange(size.sum())
            keys, row = np.unique(group[copy] * (len(terms) + 1) + np.repeat(term, size), return_inverse=True)
            docs, total = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
            np.add.at(docs, row, n[copy])
            np.add.at(total, row, n[copy] * np.repeat(times, size))
            own, term = np.divmod(keys, len(terms) + 1)
            names = pa.concat_arrays([terms, pa.array([GROUP], pa.large_string())])
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(own // width)), source.dictionary.take(pa.array(own % width)), names.take(pa.array(term)).cast(pa.string()),
                 pa.array(docs), pa.array(total)], ["lang", "source", "term", "docs", "n"])


def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of a task's texts, added up."""
    held, rows = [], 0

    def added() -> Iterator[pa.RecordBatch]:
        keys = ["lang", "source", "term"]
        table = pa.Table.from_batches(held).group_by(keys).aggregate([("docs", "sum"), ("n", "sum")])
        return iter(table.select([*keys, "docs_sum", "n_sum"]).rename_columns([*keys, "docs", "n"]).to_batches())

    for batch in count_terms(batches):
        held.append(batch)
        rows += len(batch)
        if rows > ROWS:
            yield from added()
            held, rows = [], 0
    if held:
        yield from added()


def collapsed(docs: DataFrame) -> DataFrame:
    """One row for each distinct text of a language, with its copies in each source."""
    keyed = docs.withColumn("key", F.unhex(F.sha2("text", 256)))
    copies = keyed.groupBy("lang", "key", "source").agg(F.count("*").alias("n")).groupBy("lang", "key").agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    return keyed.select("lang", "key", "text").dropDuplicates(["lang", "key"]).join(copies, ["lang", "key"]).select("lang", "text", "copies")


def share(n: Column, total: str, terms: str) -> Column:
    """A smoothed share in billionths, rounded down, plus one."""
    exact = F.lit(1_000_000_000).cast("decimal(10,0)") * (n + 5).cast("decimal(20,0)")
    return 1 + F.call_function("div", exact, (F.col(total) + 5 * F.col(terms)).cast("decimal(20,0)"))


def distances(table: pa.Table) -> pa.Table:
    """Summed differences between all sources of a language over some of its terms. Rows without a term have a source's share of terms it lacks."""
    source = table["source"].combine_chunks().dictionary_encode()
    term = table["term"].combine_chunks().dictionary_encode()
    own, held, value = source.indices.to_numpy(), term.is_valid().to_numpy(zero_copy_only=False), table["p"].to_numpy()
    size, width = len(source.dictionary), len(term.dictionary)
    lacking = np.zeros(size, np.int64)
    lacking[own[~held]] = value[~held]
    shares, has = np.repeat(lacking[:, None], width, 1), np.zeros((size, width), bool)
    at = own[held], term.indices.drop_null().to_numpy()
    shares[at], has[at] = value[held], True
    apart, either = np.zeros((size, size), np.int64), np.zeros((size, size), np.int64)
    for i in range(size):
        mine = np.flatnonzero(has[i])
        gap, only = np.abs(shares[:, mine] - shares[i, mine]), ~has[:, mine]
        apart[i] += gap.sum(1)
        apart[:, i] += (gap * only).sum(1)
        either[:, i] += only.sum(1)
        either[i] += len(mine)
    apart += (width - either) * np.abs(lacking[:, None] - lacking)
    a, b = np.nonzero(~np.eye(size, dtype=bool))
    names = source.dictionary
    return pa.table({"lang": pa.repeat(table["lang"][0], len(a)), "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": apart[a, b]})


def compare_sources(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text", min_docs: int = 30, top: int = 50) -> DataFrame:
    """Compare the sources of each language by their terms' shares.

    Terms are runs of letters, with A-Z in lower case; those in at least ``min_docs`` documents of the language count. Returns
    lang, source, part, item, value and rank: in part ``pair`` every other source of the language with the summed
    differences, in part ``term`` the ``top`` terms that the source uses more than its language does. Nulls are empty
    texts and names; repeated rows count as often as they stand; a source whose texts have no terms is compared too;
    other columns are ignored; no rows give none.
    """
    columns = {"lang": lang_col, "source": source_col, "text": text_col}
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(k) for k, c in columns.items()))
    found = collapsed(rows).mapInArrow(merged, "lang string, source string, term string, docs long, n long")
    # Dealt by term, so that adding up a source's counts and those of the whole language takes one shuffle.
    found = found.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    term = Window.partitionBy("lang", "term")
    found = found.select("lang", "source", "term", "n", F.sum("n").over(term).alias("lang_n"), F.sum("docs").over(term).alias("docs"))
    found = store(found.where((F.col("docs") >= min_docs) | (F.col("term") == GROUP)), "terms")
    counts = found.where(F.col("term") != GROUP)

    groups = found.where(F.col("term") == GROUP).select("lang", "source")
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = counts.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    sources = groups.groupBy("lang").agg(F.count("*").alias("sources"))
    groups = groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").join(sources, "lang").na.fill(0)
    groups = store(groups.withColumn("shards", (1 + F.col("sources") * F.col("terms") / CELLS).cast("int")), "groups")

    shares = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "shards", share(F.col("n"), "total", "terms").alias("p"), share(F.col("lang_n"), "lang_total", "terms").alias("q"))
    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    lacking = F.when(F.col("terms") > 0, share(F.lit(0), "total", "terms")).otherwise(0)
    everywhere = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), lacking.alias("p"), F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"))
    dealt = shares.select("lang", "source", "term", "p", F.pmod(F.hash("term"), "shards").alias("shard")).unionByName(everywhere)
    pairs = dealt.groupBy("lang", "shard").applyInArrow(distances, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return terms.withColumn("rank", rank).where(F.col("rank") <= top).unionByName(pairs.withColumn("rank", rank))
