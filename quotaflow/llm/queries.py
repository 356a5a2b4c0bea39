"""The corpus operators applied to stored tables, with production settings.

Each function takes a session and the folder of the tables and returns the operator's findings, with
digests in place of long texts so that results can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm.chosen_path import near_copies
from quotaflow.llm.decontamination import mark_benchmark_text
from quotaflow.llm.fill_middle import fill_in_middle, restored
from quotaflow.llm.language_model import score_documents
from quotaflow.llm.line_frequency import drop_boilerplate
from quotaflow.llm.packing import pack_documents
from quotaflow.llm.quality_thresholds import judge_quality
from quotaflow.llm.rendezvous import place_records, shard_of
from quotaflow.llm.repeats import removed_items
from quotaflow.llm.source_divergence import compare_sources
from quotaflow.llm.suffix_dedup import remove_repeated_strings
from quotaflow.llm.token_counts import count_tokens
from quotaflow.llm.url_filter import judge_urls
from quotaflow.llm.window_dedup import remove_repeated_windows


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A stored table."""
    return spark.read.parquet(f"{base}/{name}.parquet")


def byte_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Where each document's tokens go when the corpus is packed into sequences of 2048."""
    return pack_documents(table(spark, base, "documents"), byte_tokenizer())


def benchmark_hits(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document is benchmark text, and from how many items."""
    found = mark_benchmark_text(table(spark, base, "documents"), table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def repeated_strings(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that earlier documents have."""
    out = remove_repeated_strings(table(spark, base, "documents"))
    return out.select("doc_id", "n_bytes", removed_items().alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def boilerplate_lines(spark: SparkSession, base: str) -> DataFrame:
    """How many lines each document loses because a large part of its source's documents have them."""
    out = drop_boilerplate(table(spark, base, "documents"))
    return out.select("doc_id", "source", "n_lines", "n_dropped", F.sha2("text", 256).alias("text_sha256"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Each document's quality counts and whether it is kept."""
    out = judge_quality(table(spark, base, "documents"), table(spark, base, "labels"))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                      "kept", "rejected_by")


def repeated_windows(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without windows of 50 words that earlier documents have."""
    out = remove_repeated_windows(table(spark, base, "documents"))
    return out.select("doc_id", "n_words", removed_items().alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Words and tokens of every document under a public vocabulary of 32,000 pieces."""
    return count_tokens(table(spark, base, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


# Which hosts and paths are settled; the classifier judges the rest.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


# A small labelled table for the classifier: host names by kind, each with the same paths. All names are
# typical of their kind, not taken from any list.
BLOCKED_NAMES = """free-bets bet-bonus casino-online lucky-casino poker-win slots-jackpot sport-bets adult-x adult-video xxx-tube
sexy-cams hot-dating spam-farm link-farm seo-spam cheap-pills pharma-deals fake-watches replica-bags free-money quick-loans
crack-keygen warez-download torrent-free click-prizes win-phone"""
ALLOWED_NAMES = """library museum university research-group city-council weather garden-notes recipes history-society physics-forum
school news-daily health-service open-source-docs travel-diary bird-watching local-theatre law-review chess-club bookshop
science-blog railway-times farm-museum music-archive language-course astronomy"""
PREFIXES = "www. blog. m. -"
PATHS = "/ /en/1203 /de/88.html /es/450/ /fr/7"


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The small table that the URL classifier is fitted to."""
    def each(text: str):
        return F.explode(F.split(F.lit(" ".join(text.split())), " "))

    names = [spark.range(1).select(F.lit(y).alias("blocked"), each(n).alias("name")) for y, n in ((1, BLOCKED_NAMES), (0, ALLOWED_NAMES))]
    urls = names[0].union(names[1]).select("*", each(PREFIXES).alias("prefix")).select("*", each(PATHS).alias("path"))
    return urls.select(F.concat(F.lit("https://"), F.regexp_replace("prefix", "-", ""), "name", F.lit(".example"), "path").alias("url"), "blocked")


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the classifier."""
    return judge_urls(table(spark, base, "pages"), URL_RULES, labelled_urls(spark))


def language_scores(spark: SparkSession, base: str) -> DataFrame:
    """Each document's log10 probability under a language model of the corpus, and under word frequencies."""
    return score_documents(table(spark, base, "documents"))


def near_copy_classes(spark: SparkSession, base: str) -> DataFrame:
    """Each document's class of near copies and its number of links."""
    return near_copies(table(spark, base, "documents"))


def middles_moved(spark: SparkSession, base: str) -> DataFrame:
    """How each document is rewritten to train filling in a missing middle, and that it can be put together again."""
    out = fill_in_middle(table(spark, base, "documents"))
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def source_differences(spark: SparkSession, base: str) -> DataFrame:
    """How far apart the sources of each language are, and the terms that mark each source."""
    return compare_sources(table(spark, base, "documents"))


SHARDS = 8


def shard_places(spark: SparkSession, base: str) -> DataFrame:
    """Each document's place among eight equal shards, and its shard when a ninth is added."""
    sized = table(spark, base, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(F.col("doc_id"), [1] * (SHARDS + 1)).alias("grown_shard"))
    return place_records(sized, [1] * SHARDS).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
