"""Drop boilerplate lines: lines that stand on a large part of a site's pages.

Method: site-relative frequency. For each host, the number of pages that contain a line is divided
by the host's pages, less a few pages, which asks for a larger share on a small host and for nothing more
on a large one. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.session import store


def line_keys(text: str | Column) -> Column:
    """A fingerprint of each line, without the white space around it; null for blank lines."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.when(F.trim(x) != "", F.xxhash64(F.trim(x))))


def boilerplate(docs: DataFrame, host_col: str, text_col: str, ratio: float, spare: int) -> DataFrame:
    """Each host's boilerplate lines, as an array of fingerprints.

    Pages with the same text count as one page: copies of an article don't make it boilerplate. A
    host's array has at most (lines of an average page) / ``ratio`` entries, whatever the host's size.
    """
    pages = (docs.select(F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"), F.array_compact(F.array_distinct(line_keys(F.col(text_col)))).alias("keys"))
             .withColumn("page", F.xxhash64("keys")))
    # The page total is counted as one more line, with a null key, that stands on every page.
    lines = pages.select("host", "page", F.explode(F.concat("keys", F.array(F.lit(None).cast("long")))).alias("key"))
    counts = lines.distinct().groupBy("host", "key").agg(F.count("*").alias("n"))
    often = counts.where((F.col("n") > spare) | F.col("key").isNull())
    total = often.where("key is null").select("host", F.col("n").alias("total"))
    return (often.where("key is not null").join(total, "host").where(F.col("n") - spare > ratio * F.col("total"))
            .groupBy("host").agg(F.collect_list("key").alias("boilerplate")))


def drop_boilerplate(docs: DataFrame, host_col: str = "source", text_col: str = "text", ratio: float = 0.08,
                     spare: int = 3) -> DataFrame:
    """Remove from every text the lines that more than ``ratio`` of its host's pages contain, not counting ``spare`` of them.

    So a line of all pages goes from a host with four pages or more, and one of two or three pages always stays.
    Keeps the columns of ``docs``, replaces the text and adds n_lines and n_dropped. Blank lines stay.
    A null text stays null and counts as a page without lines; rows without a host form one host;
    repeated rows count once and are treated alike; an empty table gives an empty one.
    """
    # Stored, the lines have a known size: Spark sends them to every task if they are few, and can otherwise
    # split the documents of a large host.
    found = store(boilerplate(docs, host_col, text_col, ratio, spare), "boilerplate")
    pages = docs.select(F.struct("*").alias("page"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host")).join(found, "host", "left")
    # Taken from the table itself: a name alone could mean one of the columns selected here.
    page, known = pages["page"], pages["boilerplate"]
    text = page[text_col]
    lines = F.split(text, "\n")
    stays = F.filter(lines, lambda x: ~F.coalesce(F.array_contains(known, F.xxhash64(F.trim(x))) & (F.trim(x) != ""), F.lit(False)))
    n_lines = F.when(text.isNull(), 0).otherwise(F.size(lines)).cast("long")
    n_stay = F.when(known.isNull(), n_lines).otherwise(F.when(text.isNull(), 0).otherwise(F.size(stays))).cast("long")
    out = F.when(known.isNull() | text.isNull(), text).otherwise(F.array_join(stays, "\n"))
    rest = [page[c].alias(c) if c != text_col else out.alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return pages.select(*rest, n_lines.alias("n_lines"), (n_lines - n_stay).alias("n_dropped"))
