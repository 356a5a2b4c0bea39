"""Names that differ by a typing mistake or two."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened(text: Column) -> Column:
    """The text and every text that lacks one of its characters."""
    cut = F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1))), lambda i: F.overlay(text, F.lit(""), i, F.lit(1)))
    return F.array_distinct(F.concat(F.array(text), cut))


def near_names(names: DataFrame, entries: DataFrame, within: list) -> DataFrame:
    """Pairs of a ``name`` and an ``entry`` with equal columns ``within`` that are at most two edits apart.

    An edit inserts, deletes or replaces one character. Two such texts always have a text in common that is left when up
    to two characters are deleted from each, so an equality join on those finds every pair and few others; a word that many
    names share brings no pairs. A name of n characters leaves about n * n / 2 texts, which suits names, not documents.
    A short list of names makes many rows, so it is spread over all tasks first and never broadcast.
    """
    tasks = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def left(df: DataFrame, column: str) -> DataFrame:
        texts = F.array_distinct(F.flatten(F.transform(shortened(F.col(column)), shortened)))
        spread = df.select(*within, column).repartition(tasks, *within, column).distinct()
        return spread.select("*", F.explode(F.transform(texts, lambda t: F.xxhash64(t))).alias("_left"))

    pairs = left(names, "name").join(left(entries, "entry").hint("merge"), [*within, "_left"]).select(*within, "name", "entry").distinct()
    return pairs.withColumn("distance", F.levenshtein("name", "entry")).where("distance <= 2")
