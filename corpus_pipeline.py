"""From raw documents to packed training sequences.

Junk goes first, then boilerplate lines, near copies and benchmark text; what is left is tokenized and packed.
Every stage reads what its predecessor wrote, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm.chosen_path import near_copies
from quotaflow.llm.decontamination import mark_benchmark_text
from quotaflow.llm.line_frequency import drop_boilerplate
from quotaflow.llm.packing import pack_documents
from quotaflow.llm.quality_thresholds import judge_quality
from quotaflow.llm.queries import byte_tokenizer, table
from quotaflow.session import store

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def with_text(docs: DataFrame, text) -> DataFrame:
    """The documents with new texts and their lengths; other columns go."""
    return docs.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    judged = judge_quality(docs.select(COLUMNS), table(spark, sf_dir, "labels"), carried=COLUMNS)
    return judged.where("kept").select(COLUMNS)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that stand in a large part of a source's documents."""
    return with_text(drop_boilerplate(docs.select(COLUMNS)), F.col("text"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies: the first row. Rows are told apart by their place, not by their number."""
    rows = store(docs.select(COLUMNS).withColumn("row", F.monotonically_increasing_id()), "rows")
    first = near_copies(rows, id_col="row").where("doc_id = class_id").select(F.col("doc_id").alias("row"))
    return rows.join(first, "row", "left_semi").select(COLUMNS)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are benchmark text to a twentieth or more; cut shorter passages out of the rest."""
    found = mark_benchmark_text(docs.select(COLUMNS), table(spark, sf_dir, "benchmark"), carried=COLUMNS)
    return with_text(found.where("not contaminated"), F.coalesce("clean_text", "text"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and give every piece, with its token ids, a place in a sequence."""
    return pack_documents(docs, byte_tokenizer(), keep_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; each result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
