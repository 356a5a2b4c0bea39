"""Crediting lines to sales reps through the effective-dated territory, and other lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions.cells import strip_ws, trim_spaces


def territory_for(territory: DataFrame, source: str | None = None) -> DataFrame:
    """Territory rows (of one source) keyed by the trimmed value, rep trimmed."""
    t = territory if source is None else territory.where(F.col("source") == source)
    return t.select("source", trim_spaces("field_value").alias("_key"),
                    trim_spaces("sales_rep").alias("_rep"), "valid_from", "valid_until",
                    F.col("row_no").alias("_trow"))


def territory_timeline(territory: DataFrame, keys=("_key",)) -> DataFrame:
    """The territory as disjoint validity segments per key, each with its winning rep.

    Every validity start and end of a key cuts its timeline into segments ``[_from, _until)``
    (the last one open). A segment belongs to the lowest territory row whose interval covers
    it, so overlapping and duplicated rows are resolved once, on the territory, and a dated
    lookup then matches at most one segment. The work grows with the territory, not with the
    statement lines.
    """
    keys = list(keys)
    starts = territory.select(*keys, F.col("valid_from").alias("_from"))
    ends = territory.where(F.col("valid_until").isNotNull()).select(*keys, F.col("valid_until").alias("_from"))
    bounds = starts.union(ends).where(F.col("_from").isNotNull()).distinct()
    seg = bounds.withColumn("_until", F.lead("_from").over(Window.partitionBy(*keys).orderBy("_from")))
    t = territory.select(*[F.col(k).alias(f"_t{k}") for k in keys], "_rep", "_trow", "valid_from",
                         "valid_until")
    cond = [seg[k] == t[f"_t{k}"] for k in keys] + [
        t["valid_from"] <= seg["_from"], t["valid_until"].isNull() | (seg["_from"] < t["valid_until"])]
    # Territories are many times larger in memory than as files, so Spark would take a large one for small and broadcast it.
    return (seg.join(t.hint("merge"), cond).groupBy(*keys, "_from", "_until")
            .agg(F.min_by("_rep", "_trow").alias("_rep"), F.min("_trow").alias("_trow")))


def lookup_timeline(lines: DataFrame, timeline: DataFrame, keys=("_key",), date: str = "_date") -> DataFrame:
    """Left-join dated lines to a territory timeline; each line matches at most one segment."""
    keys = list(keys)
    tl = timeline.select(*[F.col(k).alias(f"_l{k}") for k in keys], "_from", "_until", "_rep", "_trow")
    cond = [lines[k] == tl[f"_l{k}"] for k in keys] + [
        tl["_from"] <= lines[date], tl["_until"].isNull() | (lines[date] < tl["_until"])]
    return lines.join(tl, cond, "left").drop(*[f"_l{k}" for k in keys], "_from", "_until")


def territory_overlaps(territory: DataFrame) -> DataFrame:
    """Validity segments of a key that more than one territory row covers.

    One row per (source, key, segment) with the number of covering rows, the number of
    different reps among them and the row that wins (lowest sheet row). Output grows with the
    segments, never with pairs of rows.
    """
    t = territory_for(territory)
    keys = ["source", "_key"]
    starts = t.select(*keys, F.col("valid_from").alias("_from"))
    ends = t.where(F.col("valid_until").isNotNull()).select(*keys, F.col("valid_until").alias("_from"))
    bounds = starts.union(ends).where(F.col("_from").isNotNull()).distinct()
    seg = bounds.withColumn("_until", F.lead("_from").over(Window.partitionBy(*keys).orderBy("_from")))
    r = t.select(F.col("source").alias("_ts"), F.col("_key").alias("_tk"), "_rep", "_trow",
                 "valid_from", "valid_until")
    cond = [seg["source"] == r["_ts"], seg["_key"] == r["_tk"], r["valid_from"] <= seg["_from"],
            r["valid_until"].isNull() | (seg["_from"] < r["valid_until"])]
    cover = (seg.join(r, cond).groupBy(*keys, "_from", "_until")
             .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("_rep").alias("reps"),
                  F.min("_trow").alias("winning_row_no")))
    return cover.where(F.col("rows") > 1).select(
        "source", F.col("_key").alias("field_value"), F.col("_from").alias("segment_from"),
        F.col("_until").alias("segment_until"), "rows", "reps", "winning_row_no")


def prepare_territory(territory: DataFrame) -> DataFrame:
    """Validity segments of every source's keys, resolved once for many lookups."""
    return territory_timeline(territory_for(territory), ["source", "_key"])


def resolve_reps(probes: DataFrame, territory: DataFrame, source_col: str | None = None) -> DataFrame:
    """For probes ``(_key, _date[, source])``: the rep whose validity holds on the date.

    Equality on the key plus ``valid_from <= d < valid_until`` (null = open); among matches
    the lowest territory row wins. Probes without a match are kept with a null rep.
    """
    keys = ["_key"] + (["source"] if source_col else [])
    if source_col and source_col != "source":
        probes = probes.withColumnRenamed(source_col, "source")
    out = lookup_timeline(probes, territory_timeline(territory, keys), keys)
    if source_col and source_col != "source":
        out = out.withColumnRenamed("source", source_col)
    return out


def attribute_rep(lines: DataFrame, territory: DataFrame, source: str, key, on_date,
                  out: str = "sales_rep") -> DataFrame:
    """Credit each line to the rep who owned its customer key for ``source`` on a date.

    The territory of the source is first turned into disjoint segments per key (see
    :func:`territory_timeline`; ``territory`` may already be the segments of every source, from
    :func:`prepare_territory`), so the lines need one left join and nothing else: no
    per-line de-duplication, no second pass over the lines. When the timeline is small it is
    broadcast and the lines keep their partitioning; a customer on a large share of all lines
    then costs nothing extra. A line with no match keeps a null rep.
    """
    k = trim_spaces(key) if not isinstance(key, str) else trim_spaces(F.col(key))
    d = on_date if not isinstance(on_date, str) else F.col(on_date)
    lines = lines.withColumn("_key", k).withColumn("_date", d)
    if "_from" in territory.columns:
        segments = territory.where(F.col("source") == source).drop("source")
    else:
        segments = territory_timeline(territory_for(territory, source))
    timeline = segments
    return (lookup_timeline(lines, timeline).withColumn(out, F.col("_rep"))
            .drop("_key", "_date", "_rep", "_trow"))


def attribute_rep_undated(territory: DataFrame) -> DataFrame:
    """Legacy lookup: the first territory rep (by sheet row) of each trimmed key."""
    t = territory.select(trim_spaces("field_value").alias("field_value"),
                         trim_spaces("sales_rep").alias("sales_rep"), "row_no")
    return (t.where(F.col("field_value").isNotNull())
            .groupBy("field_value").agg(F.min_by("sales_rep", "row_no").alias("sales_rep")))


def service_line_lookup(service_lines: DataFrame) -> DataFrame:
    """Service line -> product line, exact text; the last listed mapping wins."""
    return (service_lines.groupBy("service_line")
            .agg(F.max_by("product_line", "row_no").alias("product_line")))


def replace_territory_sheet(territory: DataFrame) -> DataFrame:
    """An uploaded territory sheet ready to store: text cells stripped, empty text as null."""
    def clean(c):
        s = strip_ws(c)
        return F.when(s != "", s).alias(c)
    return territory.select("row_no", clean("source"), clean("customer_field"), clean("field_value"),
                            clean("sales_rep"), "valid_from", "valid_until")
