"""Packing, benchmark text, token counts, quality, language model and URL rules."""

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quotaflow.llm import decontamination, queries
from quotaflow.llm.decontamination import mark_benchmark_text
from quotaflow.llm.fm_index import FMIndex
from quotaflow.llm.language_model import score_documents
from quotaflow.llm.packing import pack_documents, plan_layouts
from quotaflow.llm.quality_thresholds import Risk, improbable, judge_quality
from quotaflow.llm.token_counts import Unigram, count_tokens
from quotaflow.llm.text_arrays import slices
from quotaflow.llm.tokens import encode
from quotaflow.llm.url_filter import judge_urls
from tests.llm import plain
from tests.llm.rows import odd_texts, table

LABELS = "doc_id long, quality int"


def test_layouts_use_every_piece_once():
    histogram = np.bincount(np.random.default_rng(3).integers(1, 2049, 3000), minlength=2049)
    used = np.zeros(2049, np.int64)
    for times, lengths in (layouts := plan_layouts(histogram)):
        assert times > 0 and sum(lengths) <= 2048
        np.add.at(used, lengths, times)
    assert (used == histogram).all()
    assert sum(t for t, _ in layouts) * 2048 < 1.015 * (histogram * np.arange(2049)).sum() + 2048


def test_cut_texts_have_the_same_ids():
    signs = [*"ab'sST  \n\t.,12é\xa0\u3000\u0301日\x85\x1c-", "'ll", "'re", " '", "<|endoftext|>"]
    picks = np.random.default_rng(5)
    texts = ["".join(picks.choice(signs, picks.integers(0, 40))) for _ in range(3000)]
    tokenizer = Tokenizer.from_file(queries.byte_tokenizer())
    for lo, hi, data, offsets in slices(pa.array(texts)):
        ids, first = encode(queries.byte_tokenizer(), data, offsets)
        for i, text in enumerate(texts[lo:hi]):
            assert ids[first[i]:first[i + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_packed_ids_are_the_tokenizers(spark):
    rows = [*odd_texts(), (900, "end <|endoftext|> here"), (901, "a\u00a0 b  c\u3000 d \n e")]
    out = [r.asDict() for r in pack_documents(table(spark, rows), queries.byte_tokenizer(), window=256, keep_ids=True).collect()]
    tokenizer, want, got = Tokenizer.from_file(queries.byte_tokenizer()), Counter(), defaultdict(list)
    for i, t in rows:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        for at in range(0, len(ids), 256):
            raw = np.array(ids[at:at + 256], "<u4").tobytes()
            want[i, at, zlib.crc32(raw), raw, len(ids)] += 1
    assert Counter((r["doc_id"], r["start"], r["ids_crc32"], bytes(r["ids"]), r["doc_tokens"]) for r in out) == want
    for r in out:
        got[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in got.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256


def test_index_finds_every_occurrence():
    text = np.random.default_rng(2).integers(1, 5, 500)
    phrases = [text[i:i + n] for i, n in ((3, 1), (40, 3), (77, 6), (200, 9))] + [np.array([9, 9])]
    rows = np.zeros((5, 9), np.int64)
    for row, p in zip(rows, phrases):
        row[-len(p):] = p
    index = FMIndex(text)
    low, high = index.search(rows, np.array([len(p) for p in phrases]))
    for p, a, b in zip(phrases, low, high):
        want = [i for i in range(500 - len(p) + 1) if (text[i:i + len(p)] == p).all()]
        assert sorted(index.locate(np.arange(a, b)).tolist()) == want


def test_benchmark_text(spark):
    rows = odd_texts()
    long = rows[9][1]
    items = [("b", " ".join(long.split()[30:60])), ("a", long.upper()[:90]), ("c", None), ("d", "!?"), ("e", "one"), ("e", "ONE")]
    out = mark_benchmark_text(table(spark, rows), spark.createDataFrame(items, "item_id string, text string")).collect()
    want = sorted((i, n, h, f, h > 0 and 20 * h >= n) for i, n, h, f in plain.benchmark_hits(rows, items, 13))
    assert sorted((r["doc_id"], r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in out) == want
    assert sum(x[2] > 0 for x in want) > 3
    assert {r["clean_text"] for r in out if r["n_words"] == r["n_hit"] == 1} == {""}


def test_benchmark_text_goes_in_one_piece(spark, monkeypatch):
    words = [f"word{i}" for i in range(40)]
    rows = [(1, "Before it, " + ", ".join(words[:20]) + "; after it."), (2, ", ".join(words[5:30]) + " !"), (3, "word0 alone"), (4, "(" + " ".join(words[20:]) + ")\nnext")]
    items = spark.createDataFrame([("a", " ".join(words[:20])), ("b", " ".join(words[20:]))], "item_id string, text string")
    want = {1: "Before it, after it.", 2: ", ".join(words[20:30]) + " !", 3: None, 4: "(next"}
    for size in (decontamination.PASS_BYTES, 100):
        monkeypatch.setattr(decontamination, "PASS_BYTES", size)
        assert {r["doc_id"]: r["clean_text"] for r in mark_benchmark_text(table(spark, rows), items).collect()} == want


def test_most_probable_segmentation():
    scores = {"a": -2.0, "b": -2.5, "ab": -3.0, "abc": -9.0, "bc": -2.2, "c": -4.0}

    def slow(word):
        if not word:
            return 0.0, 0
        options = [(slow(word[:i])[0] + scores[word[i:]], slow(word[:i])[1] + 1) for i in range(len(word)) if word[i:] in scores]
        return max(options, key=lambda x: x[0])

    words = sorted({"a", "abc", "abcab", "bcbc", "cab", "abab", ""})
    assert Unigram(scores).counts(words) == [slow(w)[1] for w in words]
    assert Unigram(scores).counts(["é"]) == [2]


def test_token_counts(spark):
    rows = odd_texts()
    got = {r["doc_id"]: (r["n_words"], r["n_tokens"]) for r in count_tokens(table(spark, rows), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()}
    assert {i: n for i, (n, _) in got.items()} == {i: len(plain.WORD.findall(t or "")) for i, t in rows}
    assert all(n <= tokens for n, tokens in got.values())


def test_exact_binomial_bound():
    assert improbable(0, 300, 0.01, 0.05) and not improbable(0, 298, 0.01, 0.05)
    assert not improbable(5, 0, 0.01, 0.05)


def test_quality_counts_and_controlled_cutoffs(spark):
    prose = " ".join(f"word{i}" for i in range(30))
    rows = [*((i + 100, prose + f" {i}") for i in range(900)), *((i + 2000, f"{prose} {i}".replace(" ", "$$ ")) for i in range(60)), *odd_texts()]
    labels = spark.createDataFrame([*((i + 100, 1) for i in range(850)), *((i + 2000, 0) for i in range(30)), (2050, None)], LABELS)
    out = judge_quality(table(spark, rows), labels).collect()
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert sorted((r["doc_id"], *(r[c] for c in columns)) for r in out) == sorted((i, *plain.quality_counts(t)) for i, t in rows)
    kept = {r["doc_id"]: r["kept"] for r in out}
    assert all(kept[i + 100] for i in range(900)) and not any(kept[i + 2000] for i in range(60))
    few = judge_quality(table(spark, rows), labels.where("doc_id < 150 or doc_id >= 2000"), risk=Risk()).where("doc_id >= 2000 and not kept")
    assert few.count() == 0


def test_language_model_beats_word_frequency(spark):
    draw = np.random.default_rng(1)
    tongues = [[f"{k}{i}" for i in range(40)] for k in "abc"]
    rows = [(i, " ".join(draw.choice(tongues[i % 3], 150))) for i in range(400)] + [(1000, None), (1001, ""), (1002, "Unseen A1 a1")]
    out = {r["doc_id"]: r for r in score_documents(table(spark, rows)).collect()}
    words = {i: [w.lower() for w in plain.WORD.findall(t or "")] + ["\n"] for i, t in rows}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in words}
    counts = Counter(w for i, ws in words.items() if not held[i] for w in ws)
    n, v = sum(counts.values()), len(counts)
    for i, ws in words.items():
        r = out[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held[i], len(ws), sum(counts[w] > 0 for w in ws), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws))
    assert sum(r["score"] - r["base_score"] for r in out.values() if r["held_out"]) > 0


def test_rare_words_are_scored_in_context(spark):
    draw = np.random.default_rng(4)
    tongues = [["".join(draw.choice(list(letters), 6)) for _ in range(1500)] for letters in ("abcde", "vwxyz")]
    common = " ".join(f"{i}" for i in range(1100))
    rows = [(i, common) for i in range(100)] + [(200 + i, " ".join(draw.choice(tongues[i % 2], 1500))) for i in range(80)]
    held = [i for i in range(1000, 1400) if zlib.crc32(str(i).encode()) % 5 == 1][:40]
    rows += [(i, " ".join([*draw.choice(tongues[0], 20), *draw.choice(tongues[k % 2], 20)])) for k, i in enumerate(held)]
    out = {r["doc_id"]: r["score"] - r["base_score"] for r in score_documents(table(spark, rows)).collect()}
    assert sum(out[i] for i in held[::2]) > sum(out[i] for i in held[1::2]) + 20


def test_url_rules_and_classifier(spark):
    urls = ["HTTP://WWW.Example.com/en/x?q#f", "http://a.example.com/en/1", "http://example.com", "http://b.net/es/", "http://b.net?x=/es/", None, "no scheme",
            "https://free-casino-bets.org/en/4", "https://city-museum.org/en/4", "x://É.net/fr/a://b"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, queries.URL_RULES, queries.labelled_urls(spark)).collect()}
    assert got[0] == ("www.example.com", "/en/x", "www.example.com/en/", "allow")
    assert got[1] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert got[2] == ("example.com", "", None, "allow")
    assert got[3][2:] == ("net/es/", "block") and got[4][1:3] == ("", None)
    assert got[5][:3] == got[6][:3] == ("", "", None)
    assert got[7][3] == "block" and got[8][3] == "allow"
    assert got[9] == ("É.net", "/fr/a://b", "net/fr/", "block")


def test_operators_take_empty_tables(spark):
    none, labels = table(spark, []), spark.createDataFrame([], LABELS)
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string")
    for result in (pack_documents(none, queries.byte_tokenizer()), mark_benchmark_text(none, items), judge_quality(none, labels), score_documents(none),
                   judge_urls(pages, [], pages.selectExpr("url", "1 AS blocked"))):
        assert result.count() == 0


def test_pipeline_keeps_clean_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, odd_dir)
    ids = {r["doc_id"] for r in out.select("doc_id").distinct().collect()}
    assert 0.7 * docs.count() < len(ids) <= docs.count()


def test_unseen_words_share_their_part(spark):
    """All made-up unseen words together are no likelier than one count."""
    unseen = [a + b for a in "bcdfgh" for b in "xyzvw"]
    rows = [(i, "one two three one two") for i in range(60)] + [(1000 + i, w) for i, w in enumerate(unseen) if zlib.crc32(str(1000 + i).encode()) % 5 == 1]
    out = [r for r in score_documents(table(spark, rows)).collect() if r["doc_id"] >= 1000]
    assert len(out) > 3 and all(r["n_known"] == 1 for r in out)
    assert all(r["score"] < r["base_score"] for r in out)


def test_pipeline_keeps_different_texts_of_one_number(spark, odd_dir):
    draw = np.random.default_rng(3)
    texts = [" ".join(f"w{k}" for k in draw.integers(0, 9999, 60)) for _ in range(4)]
    rows = [(7, texts[0]), (7, texts[1]), (8, texts[0]), (None, texts[2]), (None, texts[3]), (None, texts[2]), (9, None), (10, "")]
    docs = table(spark, rows).withColumn("row", F.lit("x"))
    kept = corpus_pipeline.near_duplicates(spark, docs, odd_dir).collect()
    assert sorted(r["text"] or "" for r in kept) == sorted([*texts, "", ""])
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), odd_dir).count() == 0, name
        assert stage(spark, docs, odd_dir).count() >= 0, name
