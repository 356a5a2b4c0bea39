"""Restartable upload job.

A journal table records each upload, with the periods and product lines it held, once its lines are in the fact store. A
run loads only uploads missing from the journal, writes the partitions they touch (dynamic partition overwrite), and only
then records them. A run that stops between the write and the record repeats that write on restart, which changes
nothing; one that stops before the write leaves the journal without those uploads, so the restart applies them. An upload
that comes late finds in the journal what newer ones held and doesn't replace it. Tier-2 dates are derived from the stored
lines when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.operators import commission as C
from quotaflow.plans.ingest import gated_lines
from quotaflow.plans.versions import PERIOD, line_versions, present, with_period, with_save_time
from quotaflow.session import cut_lineage
from quotaflow.sources import sinks as S


def stored_beside(facts: DataFrame, lines: DataFrame, files: DataFrame, held: DataFrame) -> DataFrame:
    """Stored rows in the partitions that saving ``lines`` rewrites, with the upload that ``saved`` each.

    Rows that an interrupted run wrote from the same lines are left out. ``held`` tells rows of uploads from older ones.
    """
    touched = lines.select(*(F.col(c).alias(f"_{c}") for c in S.FACT_PARTITIONS)).distinct()
    same = [facts[c].eqNullSafe(touched[f"_{c}"]) for c in S.FACT_PARTITIONS]
    beside = facts.join(touched, same, "left_semi").join(lines.select("file_id", "row_no"), ["file_id", "row_no"], "left_anti")
    upload_of = files.select("file_id", "upload_id").dropDuplicates(["file_id"])
    return with_period(beside).join(upload_of, "file_id", "left").join(held, ["upload_id", *PERIOD, "_line"], "left")


def apply_pending(spark: SparkSession, store: str, journal: str, tables, only: DataFrame | None = None) -> int:
    """Apply every upload not yet journalled (optionally limited to ``only``); returns how many."""
    held = S.read_journal(spark, journal)
    pending = tables.statement_uploads.join(held, "upload_id", "left_anti")
    if only is not None:
        pending = pending.join(only, "upload_id", "left_semi")
    pending = cut_lineage(pending)
    if pending.isEmpty():
        return 0
    lines = cut_lineage(gated_lines(tables.statement_grid, pending, tables.rep_territory, tables.rep_rates,
                                    tables.service_lines, tables.line_edits))
    stored = stored_beside(S.read_fact_store(spark, store), lines, tables.statement_uploads, held)
    earlier = held.join(lines.select("data_source").distinct(), "data_source", "left_semi")
    S.overwrite_partitions(spark, store, present(line_versions(stored, lines, pending, earlier)))
    new = with_period(with_save_time(lines, pending)).select("saved.upload_id", *PERIOD, "_line", "saved").distinct()
    S.record_applied(pending.select("upload_id").distinct().join(new, "upload_id", "left"), journal)
    return pending.select("upload_id").distinct().count()


def current_facts(spark: SparkSession, store: str, thresholds: DataFrame) -> DataFrame:
    """The stored facts with tier-2 dates derived on read."""
    return C.stamp_tier2_dates(S.read_fact_store(spark, store), thresholds).select(*S.FACT_COLS)
