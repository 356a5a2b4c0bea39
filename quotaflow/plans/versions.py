"""Every line the fact table ever held, with the uploads between which it was there.

An upload replaces the periods that it contains for its source (see ``ingest``), so a line is there from its own
upload until the next one that replaces its period. With both uploads beside each line, the table after any upload
is a filter, and so is the present one. The searches for the next upload run over periods and uploads, not over lines.

Uploads are compared as ``(time, upload_id)``; stored rows that no upload brought have null in its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.operators.commission import null_safe_join, stamp_from_hits, tier2_hits, with_line_key
from quotaflow.sources.sinks import FACT_COLS, save_period

PERIOD = ["data_source", "_period"]
# Sources whose uploads replace single product lines when they hold several.
SAVED_BY_LINE = ("QuickBooks",)


def next_save(parts: DataFrame, keys: list, replaces: str, name: str) -> DataFrame:
    """For each row of ``parts`` (one per ``keys`` and upload), the next upload of its keys that ``replaces`` what is there."""
    later = Window.partitionBy(*keys).orderBy(F.desc_nulls_last("saved")).rowsBetween(Window.unboundedPreceding, -1)
    return parts.select(*keys, "saved", F.min(F.when(F.col(replaces), F.col("saved"))).over(later).alias(name))


def with_period(rows: DataFrame) -> DataFrame:
    """Fact rows with the period and product line that saving goes by."""
    return rows.withColumns({"_period": save_period(), "_line": F.coalesce("product_line", F.lit(""))})


def with_save_time(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Uploaded lines with the upload that ``saved`` them."""
    times = uploads.groupBy("upload_id").agg(F.struct(F.max("uploaded_at").alias("at"), "upload_id").alias("saved"))
    return lines.join(times, "upload_id").select(*FACT_COLS, "saved")


def line_versions(stored: DataFrame, lines: DataFrame, uploads: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Stored rows and uploaded lines, with the upload that ``saved`` and the one that ``replaced`` each.

    Where some uploads are in the stored rows already, these carry ``saved`` too, and ``earlier`` lists what those uploads
    held (data_source, _period, _line, saved), so that an upload that comes late finds the newer ones.
    """
    new = with_save_time(lines, uploads)
    if "saved" not in stored.columns:
        stored = stored.withColumn("saved", F.lit(None).cast(new.schema["saved"].dataType))
    rows = with_period(stored.select(*FACT_COLS, "saved").union(new))

    held = rows.select(*PERIOD, "_line", "saved")
    held = (held if earlier is None else held.union(earlier.select(held.columns))).distinct()
    own = held.where("saved is not null").select("data_source", "saved", "_line").distinct()
    single = (F.count("*") > 1) & F.col("data_source").isin(*SAVED_BY_LINE)
    how = own.groupBy("data_source", "saved").agg(single.alias("_single"))
    periods = held.select(*PERIOD, "saved").distinct().join(how, ["data_source", "saved"], "left")
    whole = next_save(periods.withColumn("_whole", ~F.col("_single")), PERIOD, "_whole", "_next_whole")
    # An upload that replaces by line does so in all of its periods, for all of its lines.
    by_line = periods.where("_single").join(own, ["data_source", "saved"]).select(*PERIOD, "_line", "saved", F.lit(True).alias("_single"))
    either = (held.where(F.col("data_source").isin(*SAVED_BY_LINE)).withColumn("_single", F.lit(False)).union(by_line)
              .groupBy(*PERIOD, "_line", "saved").agg(F.max("_single").alias("_single")))
    one = next_save(either, [*PERIOD, "_line"], "_single", "_next_single")
    ends = null_safe_join(null_safe_join(held, whole, [*PERIOD, "saved"]), one, [*PERIOD, "_line", "saved"])
    ends = ends.select(*PERIOD, "_line", "saved", F.least("_next_whole", "_next_single").alias("replaced")).where("replaced is not null")
    return null_safe_join(rows, ends, [*PERIOD, "_line", "saved"]).select(*FACT_COLS, "saved", "replaced")


def present(versions: DataFrame) -> DataFrame:
    """The fact table after the last upload."""
    return versions.where("replaced is null").select(*FACT_COLS)


def date_tiers_as_saved(versions: DataFrame, thresholds: DataFrame, own_scope: tuple) -> DataFrame:
    """The present table with the tier-2 dates that its rows got when uploads were saved one after another.

    Saving an upload dates the rows of its product lines, from all rows that the table holds at that moment; uploads of the
    sources in ``own_scope`` date all rows of their source, from those rows only. A row keeps the date of the last upload that
    dated it, or its stored one if none did. All uploads' dates come from one pass, over the tables as they then stood.
    """
    rows = with_line_key(versions)
    scoped = F.coalesce(F.col("data_source").isin(*own_scope), F.lit(False))
    pooled_at = rows.where(~scoped & F.col("line_key").isNotNull()).groupBy("line_key").agg(F.max("saved").alias("_pooled"))
    source_at = rows.where(scoped).groupBy("data_source").agg(F.max("saved").alias("_own"))
    rows = rows.join(pooled_at, "line_key", "left").join(source_at, "data_source", "left")
    there = (F.col("saved").isNull() | (F.col("saved") <= F.col("_pooled"))) & (F.col("replaced").isNull() | (F.col("replaced") > F.col("_pooled")))
    pooled = rows.where(F.col("_pooled").isNotNull() & there).withColumn("scope", F.lit(""))
    own = rows.where("_own is not null and replaced is null").withColumn("scope", F.col("data_source"))
    hits = tier2_hits(pooled.union(own), thresholds, ("scope",))
    last = F.when(F.col("_own").isNotNull() & (F.col("_pooled").isNull() | (F.col("_own") > F.col("_pooled"))), F.col("data_source")).when(F.col("_pooled").isNotNull(), "")
    now = rows.where("replaced is null").withColumn("scope", last).withColumn("_before", F.col("tier2_date"))
    dated = stamp_from_hits(now, hits, ("scope",))
    return dated.withColumn("tier2_date", F.when(F.col("scope").isNull(), F.col("_before")).otherwise(F.col("tier2_date"))).select(*FACT_COLS)
