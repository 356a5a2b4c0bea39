"""What may be saved: every uploaded file is judged once, after its lines were edited by hand.

A file is blocked whole if its header lacks a required column, if a line names a rep without rates, if a line
leaves out a value that must be filled, or if its dates can't be read. All files are judged in one aggregate over
the loaded lines, which are stored, so that judging and saving don't load them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.cells import trim_spaces
from quotaflow.operators.corrections import apply_line_edits, last_edits
from quotaflow.operators.quality import blank_columns, missing_columns
from quotaflow.operators.rows import union_sources
from quotaflow.plans import loaders as L
from quotaflow.plans.harmonise import loaded_lines, to_fact_lines
from quotaflow.session import store


def edited_lines(grid: DataFrame, uploads: DataFrame, territory: DataFrame, service_lines: DataFrame, edits: DataFrame) -> DataFrame:
    """All suppliers' lines in fact-table shape after hand edits, each with its number of blank values (``blanks``); stored.

    Files without a required column have no lines.
    """
    parts = []
    # Found once; each supplier's lines then meet only the edits of their own files.
    last = store(last_edits(edits).join(uploads.select("file_id", "source").distinct(), "file_id"), "last-edits")
    for source, lines in loaded_lines(grid, uploads, territory, service_lines).items():
        lines = apply_line_edits(lines, last.where(F.col("source") == source).drop("source"))
        parts.append(to_fact_lines(source, lines, F.size(blank_columns(source, lines)).alias("blanks")))
    unreadable = missing_columns(grid, uploads).select("file_id").distinct()
    return store(union_sources(*parts).join(unreadable, "file_id", "left_anti"), "edited-lines")


def judge_files(lines: DataFrame, grid: DataFrame, uploads: DataFrame, rates: DataFrame) -> DataFrame:
    """One row per uploaded file: what its lines (see ``edited_lines``) lack, and whether that blocks it."""
    known = rates.where("sales_rep is not null").select("sales_rep", F.lit(True).alias("known")).distinct()
    per_rep = lines.groupBy("file_id", "sales_rep").agg(F.count("*").alias("lines"), F.sum("blanks").alias("blanks"))
    unknown = F.col("known").isNull() & (trim_spaces("sales_rep") != "")
    found = per_rep.join(known, "sales_rep", "left").groupBy("file_id").agg(
        F.sum("lines").alias("lines"), F.count_if(unknown).alias("unknown_reps"), F.sum("blanks").alias("blank_cells"))
    missing = missing_columns(grid, uploads).groupBy("file_id").agg(F.count("*").alias("missing_columns"))
    rejected = L.inspektor_rejections(grid, uploads).select("file_id", F.lit(True).alias("rejected"))
    counts = ["missing_columns", "unknown_reps", "blank_cells"]
    files = uploads.select("file_id", "source").dropDuplicates(["file_id"])
    judged = files.join(found, "file_id", "left").join(missing, "file_id", "left").join(rejected, "file_id", "left").na.fill(0, ["lines", *counts])
    blocked = F.coalesce("rejected", F.lit(False)) | (F.greatest(*counts) > 0)
    return judged.select("file_id", "source", "lines", *counts, blocked.alias("blocked"))


def accepted_lines(grid: DataFrame, uploads: DataFrame, territory: DataFrame, rates: DataFrame, service_lines: DataFrame, edits: DataFrame) -> DataFrame:
    """Edited lines of all files that may be saved."""
    lines = edited_lines(grid, uploads, territory, service_lines, edits)
    blocked = judge_files(lines, grid, uploads, rates).where("blocked").select("file_id")
    return lines.drop("blanks").join(blocked, "file_id", "left_anti")
