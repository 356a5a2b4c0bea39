"""Data-quality gates, reported as rows instead of messages.

Each check returns the offending keys with a ``rule`` and a ``severity``; an 'error' blocks a
load, a 'warning' does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.cells import strip_ws, trim_spaces
from quotaflow.operators.rows import blank_cell, union_sources
from quotaflow.session import store
from quotaflow.sources.grid import layout_files
from quotaflow.sources.layouts import CHECKED_LAYOUTS, LAYOUTS


def _required_map() -> F.Column:
    pairs = []
    for n in CHECKED_LAYOUTS:
        pairs += [F.lit(n), F.array(*[F.lit(c) for c in LAYOUTS[n].required])]
    return F.create_map(*pairs)


def missing_columns(grid: DataFrame, uploads: DataFrame) -> DataFrame:
    """Required header names absent from each file's header row (extra names are allowed)."""
    files = layout_files(uploads, CHECKED_LAYOUTS).select("file_id", "source", "header_row")
    header = (grid.join(files, "file_id").where(F.col("row_no") == F.col("header_row"))
              .select("file_id", F.transform("cells", lambda x: strip_ws(x)).alias("header")))
    j = files.join(header, "file_id", "left")
    need = F.try_element_at(_required_map(), F.col("source"))
    missing = F.array_except(need, F.coalesce(F.col("header"), F.array().cast("array<string>")))
    return (j.select("file_id", "source", F.explode(missing).alias("column"))
            .withColumn("rule", F.lit("missing_column")).withColumn("severity", F.lit("error")))


# Values that must be filled, for layouts where some may be blank; elsewhere every value must be. Numbers that a
# statement leaves out are loaded as 0 in these layouts, so they are filled.
MUST_BE_FILLED = {
    "novo": ("customer_number", "extension", "commission_rate", "commission_amount", "comm_year", "comm_month"),
    "chemence": ("source_id", "sales_rep", "account_number", "sales_total", "commission", "comm_year", "comm_month"),
}
# Fields that come from the upload, or fall back to it.
UPLOAD_FIELDS = {"file_id", "row_no", "upload_id", "source", "comm_year", "comm_month", "rev_year", "rev_month",
                 "uploaded_at", "header_row", "statement_date", "unfilled"}


def blank_columns(source: str, lines: DataFrame) -> F.Column:
    """The names of a loaded line's values that are null or empty though they must be filled.

    Loaders that drop columns which must be filled list the blank ones in ``unfilled``.
    """
    names = MUST_BE_FILLED.get(source) or [c for c in lines.columns if c not in UPLOAD_FIELDS]
    blank = F.array_compact(F.array(*[F.when(blank_cell(F.col(c).cast("string")), F.lit(c)) for c in names]))
    return F.concat(blank, "unfilled") if "unfilled" in lines.columns else blank


def blank_cells(lines: dict) -> DataFrame:
    """Per loaded line, the values that are null or empty though they must be filled.

    ``lines`` holds each layout's loaded lines by layout name. Cells that a statement leaves out
    because they repeat the row above are filled by then and don't count.
    """
    return union_sources(*(
        loaded.select("file_id", F.col("row_no").cast("bigint").alias("row_no"), F.lit(source).alias("source"),
                      F.explode(blank_columns(source, loaded)).alias("column"), F.lit("blank").alias("rule"), F.lit("error").alias("severity"))
        for source, loaded in lines.items()))


def nonpositive_amounts(qb_lines: DataFrame) -> DataFrame:
    """QuickBooks lines whose amount is zero or negative; they still load."""
    return (qb_lines.where(F.col("amount") <= 0)
            .select("file_id", "row_no", "amount", F.lit("warning").alias("severity")))


def unknown_reps(facts: DataFrame, rates: DataFrame) -> DataFrame:
    """Rep names used by facts that match no rate row exactly, with their row counts."""
    used = facts.where(F.col("sales_rep").isNotNull() & (trim_spaces("sales_rep") != ""))
    known = rates.select("sales_rep").where(F.col("sales_rep").isNotNull()).distinct()
    return (used.join(known, "sales_rep", "left_anti")
            .groupBy("sales_rep").agg(F.count(F.lit(1)).alias("rows")))


TERRITORY_REQUIRED = ["source", "customer_field", "field_value", "sales_rep", "valid_from"]
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def validate_territory(territory: DataFrame, rates: DataFrame) -> DataFrame:
    """Blank cells, date texts not YYYY-MM-DD and reps without rates, per sheet row."""
    t = territory
    blanks = [t.where(blank_cell(F.col(c).cast("string")))
              .select(F.col("row_no").alias("sheet_row"), F.lit(c).alias("column"),
                      F.lit("blank").alias("rule")) for c in TERRITORY_REQUIRED]
    dates = [t.where(F.col(c).isNotNull() & ~F.col(c).cast("string").rlike(ISO_DATE))
             .select(F.col("row_no").alias("sheet_row"), F.lit(c).alias("column"),
                     F.lit("date_format").alias("rule")) for c in ["valid_from", "valid_until"]]
    known = rates.select(F.col("sales_rep").alias("_known")).where(F.col("_known").isNotNull()).distinct()
    reps = (t.withColumn("_rep", trim_spaces("sales_rep")).where(F.col("_rep") != "")
            .join(known, F.col("_rep") == F.col("_known"), "left_anti")
            .select(F.col("row_no").alias("sheet_row"), F.lit("sales_rep").alias("column"),
                    F.lit("unknown_rep").alias("rule")))
    out = blanks[0]
    for d in blanks[1:] + dates + [reps]:
        out = out.unionByName(d)
    return out.withColumn("severity", F.lit("error"))


def validate_rates(rates: DataFrame) -> DataFrame:
    """Rep and tier-1 rate required; both rates within 0..100 (a null rate fails its range)."""
    def in_range(c):
        return F.coalesce(F.col(c).between(0, 100), F.lit(False))
    rules = [("rep_required", blank_cell(F.col("sales_rep"))),
             ("tier1_required", F.col("tier1_rate").isNull()),
             ("tier1_range", ~in_range("tier1_rate")),
             ("tier2_range", ~in_range("tier2_rate"))]
    checks = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return (rates.select("row_no", F.explode(F.array_compact(checks)).alias("rule"))
            .withColumn("severity", F.lit("error")))


def late_lines(facts: DataFrame) -> DataFrame:
    """Per source and commission month: rows recognised more than three months earlier."""
    lag = (F.col("comm_year") * 12 + F.col("comm_month")) - (F.col("rev_year") * 12 + F.col("rev_month"))
    late = F.coalesce(lag > 3, F.lit(False))
    return (facts.groupBy("data_source", "comm_year", "comm_month")
            .agg(F.sum(late.cast("long")).alias("late_rows"),
                 F.coalesce(F.sum(F.when(late, F.coalesce("sales_actual", F.lit(0)))), F.lit(0))
                 .cast("decimal(25,2)").alias("late_sales"),
                 F.count(F.lit(1)).alias("all_rows")))


def attribution_coverage(facts: DataFrame, rates: DataFrame) -> DataFrame:
    """Share of each source's monthly sales with no rep or a rep that has no rates."""
    known = (rates.select(F.col("sales_rep").alias("_known")).where(F.col("_known").isNotNull())
             .distinct().withColumn("_has_rate", F.lit(True)))
    f = facts.join(known, facts["sales_rep"] == known["_known"], "left")
    unattributed = (F.col("sales_rep").isNull() | (trim_spaces("sales_rep") == "")
                    | F.col("_has_rate").isNull())
    s = F.coalesce(F.col("sales_actual"), F.lit(0))
    g = (f.groupBy("data_source", "comm_year", "comm_month")
         .agg(F.sum(s).cast("decimal(25,2)").alias("total_sales"),
              F.coalesce(F.sum(F.when(unattributed, s)), F.lit(0)).cast("decimal(25,2)")
              .alias("unattributed_sales")))
    share = F.when(F.col("total_sales") != 0,
                   F.col("unattributed_sales").cast("double") / F.col("total_sales").cast("double"))
    return g.withColumn("share", share)


def first_copies(grid: DataFrame, candidates: DataFrame) -> DataFrame:
    """Rows of the files that ``candidates`` may repeat, with their cells as ``b_cells``."""
    rows = grid.select(F.col("file_id").alias("first_file_id"), "row_no", F.col("cells").alias("b_cells"))
    return rows.join(candidates.select("first_file_id"), "first_file_id", "left_semi")


def duplicate_uploads(grid: DataFrame, uploads: DataFrame) -> DataFrame:
    """Files uploaded again unchanged, each paired with the earliest identical file.

    Files are grouped by an order-independent fingerprint (row count and two sums of 64-bit
    row hashes over (row_no, cells)), so no file's rows are ever gathered in one place.
    Candidate pairs are then confirmed exactly, row by row, with a join on (file, row_no) that
    takes only the candidates' rows; the candidates are stored, one row per file.
    """
    sentinel = F.transform("cells", lambda x: F.coalesce(x, F.lit("\u0000")))
    g = grid.select("file_id", "row_no", sentinel.alias("cells"))
    fp = (g.groupBy("file_id")
          .agg(F.count(F.lit(1)).alias("rows"),
               F.sum(F.xxhash64("row_no", "cells").cast("decimal(38,0)")).alias("h1"),
               F.sum(F.xxhash64(F.lit("salt"), "cells", "row_no").cast("decimal(38,0)")).alias("h2")))
    files = uploads.select("file_id", "source", "uploaded_at").join(fp, "file_id")
    sig = ["source", "rows", "h1", "h2"]
    first = (files.groupBy(*sig)
             .agg(F.min(F.struct("uploaded_at", "file_id")).alias("_first"),
                  F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") > 1)
             .select(*sig, F.col("_first.file_id").alias("first_file_id")))
    cand = store(files.join(first, sig).where(F.col("file_id") != F.col("first_file_id"))
                 .select("file_id", "source", "first_file_id", "rows"), "same-fingerprint")
    a = g.join(cand.select("file_id", "first_file_id"), "file_id")
    same = (a.join(first_copies(g, cand), ["first_file_id", "row_no"])
            .where(F.col("cells") == F.col("b_cells"))
            .groupBy("file_id").agg(F.count(F.lit(1)).alias("_same")))
    return (cand.join(same, "file_id").where(F.col("_same") == F.col("rows"))
            .select("file_id", "source", "first_file_id", "rows"))


def effective_uploads(uploads: DataFrame) -> DataFrame:
    """Per source and commission month, the latest upload and how many it supersedes."""
    ups = (uploads.groupBy("upload_id", "source", "comm_year", "comm_month")
           .agg(F.max("uploaded_at").alias("uploaded_at"), F.count(F.lit(1)).alias("files")))
    latest = F.max(F.struct("uploaded_at", "upload_id", "files"))
    return (ups.groupBy("source", "comm_year", "comm_month")
            .agg(latest.alias("_l"), F.count(F.lit(1)).alias("_n"))
            .select("source", "comm_year", "comm_month", F.col("_l.upload_id").alias("upload_id"),
                    F.col("_l.uploaded_at").alias("uploaded_at"), F.col("_l.files").alias("files"),
                    (F.col("_n") - 1).alias("superseded")))
