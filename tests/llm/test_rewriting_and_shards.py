"""Moved middles, differences between sources and shards against plain versions."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quotaflow.llm import fill_middle, queries, source_divergence
from quotaflow.llm.fill_middle import fill_in_middle, restored
from quotaflow.llm.rendezvous import place_records, shard_of
from quotaflow.llm.source_divergence import compare_sources
from tests.llm import plain
from tests.llm.rows import odd_texts, table


def line_texts():
    """Made-up texts with many lines, marks at several places, and lines longer than a chunk."""
    draw = random.Random(3)
    signs = ["\n", "\n\n", "été ", "日本", "a" * 300, "word ", "<", "P>", "\r\n", "tail\n"]
    texts = ["".join(draw.choices(signs, [5, 1, 4, 2, 1, 9, 1, 1, 1, 3], k=draw.randrange(400))) for _ in range(60)]
    return [*texts, *texts[:5], "x" * 500 + "<M>" + "y" * 500, "<<P>>", "\n", "no line end", "line\n" * 5000, "a\n" * 20 + "<P"]


def test_middles_move_and_come_back(spark):
    rows = [*odd_texts(), *((i + 100, t) for i, t in enumerate(line_texts())), (None, "one\ntwo\nthree\n"), (-4, "one\ntwo")]
    out = fill_in_middle(table(spark, rows)).withColumn("again", restored(F.col("output"), F.col("form"))).collect()
    columns = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "again"]
    assert Counter(tuple(r[c] for c in columns) for r in out) == Counter((i, *plain.middle_moved(i, t), t or "") for i, t in rows)
    assert len({r["form"] for r in out}) == 3


def test_some_texts_stay_as_they_are(spark):
    rows = [(i, "one\ntwo\nthree\n") for i in range(300)]
    forms = Counter(r["form"] for r in fill_in_middle(table(spark, rows), share=60, suffix_first=0).collect())
    assert set(forms) == {"plain", "psm"} and 80 < forms["plain"] < 160


def test_chunks_find_marks_and_lines_wherever_they_are_cut(monkeypatch):
    monkeypatch.setattr(fill_middle, "MEMORY", 50)
    for text in line_texts():
        raw = text.encode()
        lines = text.split("\n")
        ends = sorted({*random.Random(len(raw)).choices(range(1, len(raw) + 1), k=min(40, len(raw))), len(raw)}) if raw else []
        found = fill_middle.Text(raw, ends, fill_middle.Chunks())
        assert found.marked == any(m in text for m in ("<P>", "<S>", "<M>"))
        assert found.n == len(lines) - (not lines[-1])
        for k in {0, found.n // 2, found.n}:
            want = "".join(x + "\n" for x in lines[:k])[:len(text)]
            assert found.after(k) == (len(want.encode()), len(want))


def test_copies_fall_into_the_same_chunks():
    draw = random.Random(2)
    shared, known = draw.randbytes(20000), fill_middle.Chunks()
    for head in (b"", draw.randbytes(777)):
        data = fill_middle.np.frombuffer(head + shared, fill_middle.np.uint8)
        size = len(known)
        fill_middle.Text(head + shared, fill_middle.chunk_ends(data).tolist(), known)
    assert len(known) - size < 12 < size


@pytest.mark.parametrize("cells", [1 << 16, 40])
def test_sources_against_plain_counts(spark, monkeypatch, cells):
    monkeypatch.setattr(source_divergence, "CELLS", cells)
    draw = random.Random(8)
    words = ["Alpha", "beta", "été", "ÉTÉ", "c3po", "x", "日本", "don't", "GAMMA"]
    texts = [" ".join(draw.choices(words, range(9, 0, -1), k=draw.randrange(30))) for _ in range(40)]
    rows = [(draw.choice(["en", "fr", None]), draw.choice(["a", "b", "é", None, "d"]), draw.choice(texts)) for _ in range(300)]
    rows += [("en", "b", texts[0])] * 100 + [("en", "only empty", None), ("de", "alone", "word"), ("it", "p", ""), ("it", "q", "!")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, n long, term string")
    got = sorted(map(tuple, compare_sources(docs, min_docs=12, top=3).collect()))
    assert got == sorted(plain.source_differences(rows, 12, 3))


def test_new_shards_only_take_records(spark):
    rows = [(i, f"text {i}") for i in range(6000)] + [(7, "text 7")] * 500 + [(None, None)] * 300
    docs = table(spark, rows).withColumn("shard", F.lit("old"))
    weights = [1, 1, 2, 0.5]
    out = place_records(docs.withColumn("grown", shard_of(F.col("doc_id"), [*weights, 1])), weights).collect()
    assert Counter((r["doc_id"], r["text"]) for r in out) == Counter(rows)
    slots = defaultdict(list)
    for r in out:
        slots[r["shard"]].append(r["slot"])
        assert r["grown"] in (r["shard"], 4)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    shards = {r["doc_id"]: r["shard"] for r in out}
    assert len(set((r["doc_id"], r["shard"]) for r in out)) == len(shards)
    won = Counter(shards.values())
    assert all(abs(won[s] / 6000 - w / 4.5) < 0.03 for s, w in enumerate(weights))
    with pytest.raises(ValueError):
        place_records(docs, [1, 0])


def test_queries_over_stored_documents(spark, odd_dir):
    docs = [(r["doc_id"], r["text"], r["lang"], r["source"]) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    moved = queries.middles_moved(spark, odd_dir).collect()

    def digest(text):
        return plain.hashlib.sha256(text.encode()).hexdigest()

    def expected(number, text):
        *counts, out = plain.middle_moved(number, text)
        return (number, *counts, digest(out), digest(text or ""))

    assert Counter(map(tuple, moved)) == Counter(expected(i, t) for i, t, *_ in docs)
    assert Counter(map(tuple, queries.source_differences(spark, odd_dir).collect())) == Counter(plain.source_differences([(a, s, t) for _, t, a, s in docs], 30, 50))
    places = queries.shard_places(spark, odd_dir).collect()
    want = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in docs)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in places) == want
    assert {r["grown_shard"] for r in places if r["grown_shard"] != r["shard"]} == {8}


def test_empty_tables(spark):
    none = table(spark, [])
    for out in (fill_in_middle(none), compare_sources(none), place_records(none, [1, 1])):
        assert out.count() == 0
