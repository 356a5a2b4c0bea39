"""Hand corrections to loaded lines before they are saved.

Corrections arrive as a patch table ``(file_id, row_no, action, <column values>...)`` with
action 'edit' (set the given non-null values), 'delete' or 'add'. A delete wins over an edit of
the same line. Applying patches is a join on the line key, so any number of corrections over
any number of lines is one distributed step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["file_id", "row_no"]


def apply_corrections(lines: DataFrame, patches: DataFrame, columns: list, order: str | None = None) -> DataFrame:
    """Lines with edits applied and deleted lines removed, plus added lines.

    Of several edits of one cell the last by the patches' column ``order`` counts; without an order, the greatest value.
    """
    def edited(c: str):
        value = F.when(F.col("action") == "edit", F.col(c))
        return F.max(value) if order is None else F.max_by(value, F.when(value.isNotNull(), F.col(order)))

    p = patches.groupBy(*KEY).agg(
        F.max((F.col("action") == "delete").cast("int")).alias("_delete"),
        *[edited(c).alias(f"_edit_{c}") for c in columns])
    j = lines.join(p, KEY, "left")
    kept = j.where(F.coalesce(F.col("_delete"), F.lit(0)) == 0)
    edited = kept.select(*[F.coalesce(F.col(f"_edit_{c}"), F.col(c)).alias(c) if c in columns
                           else F.col(c) for c in lines.columns])
    added = patches.where(F.col("action") == "add").select(
        *[F.col(c).cast(lines.schema[c].dataType) if c in patches.columns
          else F.lit(None).cast(lines.schema[c].dataType).alias(c) for c in lines.columns])
    return edited.unionByName(added)


def last_edits(edits: DataFrame) -> DataFrame:
    """The edit of each line that counts, the one with the greatest ``edit_id``, as ``_edit``."""
    values = F.struct("deleted", F.col("sales_rep").alias("rep"), F.col("rev_date").alias("date"))
    return edits.groupBy(*KEY).agg(F.max_by(values, "edit_id").alias("_edit"))


def apply_line_edits(lines: DataFrame, edits: DataFrame) -> DataFrame:
    """Loaded lines after the edits made by hand before saving.

    Edits are ``(edit_id, file_id, row_no, deleted, sales_rep, rev_date)``, or the result of :func:`last_edits`. Only the last
    edit of a line counts: it deletes the line or replaces its rep and its revenue date where it has them. An edited date also
    decides the line's revenue month, before the one chosen at upload. Edits of rows that are no lines change nothing.
    """
    date = "rev_date" if "rev_date" in lines.columns else "rev_month_start"
    last = edits if "_edit" in edits.columns else last_edits(edits)
    # Edits grow with the lines but are tiny as files, so Spark would take them for small and broadcast them.
    kept = lines.join(last.hint("merge"), KEY, "left").where(~F.coalesce(F.col("_edit.deleted"), F.lit(False)))
    new = {"sales_rep": F.col("_edit.rep"), date: F.col("_edit.date") if date == "rev_date" else F.trunc("_edit.date", "month"),
           "rev_year": F.year("_edit.date"), "rev_month": F.month("_edit.date")}
    return kept.select(*[F.coalesce(new[c], F.col(c)).alias(c) if c in new else F.col(c) for c in lines.columns])
