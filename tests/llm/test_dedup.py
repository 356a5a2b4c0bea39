"""Repeated windows and strings, near copies and boilerplate lines against plain versions."""

import random
from collections import defaultdict

import numpy as np
import pytest

from quotaflow.llm import chosen_path
from quotaflow.llm.chosen_path import near_copies
from quotaflow.llm.components import connected
from quotaflow.llm.line_frequency import drop_boilerplate
from quotaflow.llm.repeats import removed_items
from quotaflow.llm.suffix_dedup import remove_repeated_strings, suffix_order
from quotaflow.llm.window_dedup import remove_repeated_windows
from tests.llm import plain
from tests.llm.rows import odd_texts, table


def test_suffixes_come_in_order():
    data = np.frombuffer(b"banana bandana banana band " * 9 + b"bananas", np.uint8)
    at, length = np.arange(len(data) - 43), 43
    order, new = suffix_order(data, at, length)
    strings = [data[i:i + length].tobytes() for i in at[order]]
    assert strings == sorted(strings) and sorted(order) == list(range(len(at)))
    assert new.tolist() == [i == 0 or strings[i] != strings[i - 1] for i in range(len(strings))]


@pytest.mark.parametrize("length", [8, 50])
def test_repeated_windows_of_words(spark, length):
    rows = odd_texts()
    out = remove_repeated_windows(table(spark, rows), window=length).withColumn("n", removed_items())
    got = sorted((r["doc_id"], r["n_words"], r["n"], r["text"]) for r in out.collect())
    want = [(i, len(w), sum(g), " ".join(x for x, y in zip(w, g) if not y)) for i, w, g in plain.without_earlier_windows(rows, plain.WORD.findall, length)]
    assert got == sorted(want)


def test_repeated_strings_of_bytes(spark):
    rows = odd_texts()
    out = remove_repeated_strings(table(spark, rows)).withColumn("n", removed_items())
    got = sorted((r["doc_id"], r["n_bytes"], r["n"], bytes(r["kept"])) for r in out.collect())
    want = [(i, len(b), sum(g), bytes(x for x, y in zip(b, g) if not y)) for i, b, g in plain.without_earlier_windows(rows, str.encode, 50)]
    assert got == sorted(want)


def test_rows_without_a_number_come_last(spark):
    text = odd_texts()[7][1]
    got = {r["doc_id"]: r["text"] for r in remove_repeated_windows(table(spark, [(None, text), (4, text)])).collect()}
    assert got == {4: text, None: ""}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (300, 301), (301, 300)]
    got = {r["id"]: r["component"] for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, 300: 300, 301: 300}


@pytest.mark.parametrize("chunk", [1024, 60])
def test_all_texts_of_a_crowd_meet(spark, monkeypatch, chunk):
    """Texts that pick the same shingles at every level are told apart by comparing them, not by chance."""
    monkeypatch.setattr(chosen_path, "CHUNK", chunk)
    picks = [f"array(array({k}L)) AS picks_{k}" for k in range(chosen_path.LEVELS)]
    dealt = chosen_path.split_buckets(spark.range(150).selectExpr("id AS text_id", "X'00' AS sketch", *picks), 3)
    rooms = defaultdict(set)
    for r in dealt.collect():
        rooms[r["shard"], r["bucket"]].add(r["text_id"])
    assert len({(a, b) for room in rooms.values() for a in room for b in room if a < b}) == 150 * 149 // 2


def test_crowds_are_linked_as_by_comparing_all():
    draw = np.random.default_rng(5)
    sketch = draw.integers(1, 9, (12, chosen_path.BINS))[draw.integers(0, 12, 200)].astype(np.uint8)
    changed = draw.random(sketch.shape) < draw.random((200, 1)) * 0.5
    sketch[changed] = draw.integers(0, 9, changed.sum())
    text = np.arange(200) * 3
    every = [(i, j) for i in range(200) for j in range(i) if chosen_path.likely(sketch[i:i + 1], sketch[j:j + 1], 0.8)[0]]
    a, b = (np.concatenate(x) for x in chosen_path.crowd_links(text, sketch, 0.8))
    assert chosen_path.roots(a, b) == chosen_path.roots(*(text[list(x)] for x in zip(*every)))


def test_near_copies_in_small_and_large_groups(spark):
    draw = random.Random(5)
    base = [[f"w{draw.randrange(9999)}" for _ in range(200)] for _ in range(4)]
    texts = [" ".join(b) for b in base]
    for k in range(150):  # a crowd too large for one bucket
        words = list(base[0])
        words[draw.randrange(200)] = f"changed{k}"
        texts.append(" ".join(words))
    for n in (1, 3, 9):
        words = list(base[1])
        for at in draw.sample(range(200), n):
            words[at] = "other"
        texts.append(" ".join(words))
    rows = list(enumerate([*texts, texts[0], None, "", "one two", "one two"]))
    sets = {}
    for i, t in rows:
        w = plain.WORD.findall(t or "")
        sets[i] = frozenset(tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))) if w else frozenset()
    first = {}
    for i, s in sets.items():
        first.setdefault(s if s else i, i)
    distinct = {i: s for s, i in first.items() if isinstance(s, frozenset)}
    links = defaultdict(set)
    for i, x in distinct.items():
        links[i] = {j for j, y in distinct.items() if i != j and len(x & y) >= 0.8 * len(x | y)}
    classes = {}
    for i in sorted(distinct):
        todo = [i] if i not in classes else []
        while todo:
            j = todo.pop()
            if j not in classes:
                classes[j] = i
                todo += links[j]
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_copies(table(spark, rows)).collect()}
    assert got == {i: (classes[first[s]], len(links[first[s]])) if s else (i, 0) for i, s in sets.items()}


def test_boilerplate_lines_go_and_content_stays(spark):
    rows = [(i, f"Home | About\nstory {i}\n\n  tail {i}") for i in range(30)] + [(99, None), (98, ""), (97, "Home | About")] + [(50, "a copied story")] * 40
    got = {r["doc_id"]: (r["text"], r["n_dropped"]) for r in drop_boilerplate(table(spark, rows), ratio=0.5).collect()}
    assert got == {**{i: (f"story {i}\n\n  tail {i}", 1) for i in range(30)}, 99: (None, 0), 98: ("", 0), 97: ("", 1), 50: ("a copied story", 0)}


def test_boilerplate_against_plain_counts(spark):
    draw = random.Random(4)
    hosts = [*"abc", None] + ["large"] * 6
    pages = [(draw.choice(hosts), "\n".join(draw.choices(["menu", " menu", "", "footer", *(f"line {k}" for k in range(40))], k=draw.randrange(9)))) for _ in range(300)]
    pages += [("small", f"menu\nstory {i}") for i in range(9)] + [("pair", f"menu\nstory {i}") for i in range(2)] + [("long", "x " * 400_000 + "\nmenu"), ("a", None)]
    docs = spark.createDataFrame([(i, *p, "x", "y") for i, p in enumerate(pages)], "doc_id long, source string, text string, boilerplate string, host string")
    out = {r["doc_id"]: r for r in drop_boilerplate(docs).collect()}
    assert [out[i]["text"] for i in range(len(pages))] == list(plain.without_boilerplate(pages, 0.08, 3))
    assert {r["boilerplate"] for r in out.values()} == {"x"}
    assert {out[i]["n_dropped"] for i, p in enumerate(pages) if p[0] == "small"} == {1}


def test_empty_tables(spark):
    none = table(spark, [])
    for result in (remove_repeated_windows(none), remove_repeated_strings(none), near_copies(none), drop_boilerplate(none)):
        assert result.count() == 0
