"""The upload job: statements in, fact table out.

Applying uploads one after another, each replacing the periods it contains for its source, leaves every
(source, period) holding the lines of the last upload (by upload time) that contained it, or the stored
rows if no upload did. A line's period is its revenue month or, where it has none, its commission month.
QuickBooks uploads with several product lines replace only those lines. That end state is computed
declaratively, from the uploads that touch each period, instead of in a loop, so the whole job is one plan
over all uploads at once and re-running it changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.operators import commission as C
from quotaflow.operators import reports as R
from quotaflow.plans.gates import accepted_lines
from quotaflow.plans.harmonise import SOURCE_SCOPED_TIER_DATING, harmonise
from quotaflow.plans.versions import date_tiers_as_saved, line_versions, present
from quotaflow.session import cut_lineage, store
from quotaflow.sources.sinks import FACT_COLS


def gated_lines(grid, uploads, territory, rates, service_lines, edits) -> DataFrame:
    """Priced lines, after hand edits, of the files that may be saved (see ``gates``)."""
    return harmonise(accepted_lines(grid, uploads, territory, rates, service_lines, edits), rates)


def apply_uploads(stored: DataFrame, lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Stored facts after all uploads: lines that no later upload replaced, and stored rows that none did."""
    return present(line_versions(stored, lines, uploads))


def ingest_statements(grid, uploads, territory, rates, thresholds, service_lines, edits, stored: DataFrame) -> DataFrame:
    """The new fact table after applying every upload that may be saved and re-dating tier 2."""
    lines = cut_lineage(gated_lines(grid, uploads, territory, rates, service_lines, edits))
    facts = cut_lineage(apply_uploads(stored, lines, uploads))
    return C.stamp_tier2_dates(facts, thresholds).select(*FACT_COLS)


def all_versions(grid, uploads, territory, rates, service_lines, edits, stored: DataFrame) -> DataFrame:
    """Every line the fact table held while the uploads that may be saved were applied (see ``versions``); stored."""
    lines = cut_lineage(gated_lines(grid, uploads, territory, rates, service_lines, edits))
    return store(line_versions(stored, lines, uploads), "versions")


def replay_uploads(grid, uploads, territory, rates, thresholds, service_lines, edits, stored: DataFrame) -> DataFrame:
    """The fact table after all uploads, with the tier-2 dates that each upload left when it was saved."""
    versions = all_versions(grid, uploads, territory, rates, service_lines, edits, stored)
    return date_tiers_as_saved(versions, thresholds, SOURCE_SCOPED_TIER_DATING)


def month_end_close(grid, uploads, territory, rates, thresholds, objectives, service_lines, edits,
                    stored: DataFrame) -> dict:
    """Ingest, refresh and re-date, then the reports of the month-end pack."""
    facts = ingest_statements(grid, uploads, territory, rates, thresholds, service_lines, edits, stored)
    return {
        "facts": facts,
        "commission_report": R.commission_report(facts, thresholds),
        "rep_commission_report": R.rep_commission_report(facts, thresholds),
        "performance_summary": R.performance_summary(facts, thresholds, objectives),
    }


def payout_restatement(before: DataFrame, after: DataFrame, thresholds: DataFrame) -> DataFrame:
    """What reps are owed, or were overpaid, for each commission month when the fact table changes.

    Both sides are paid by the catch-up rule, so a month can change without a changed line of its own: the threshold may
    be reached earlier or later than before. A side without a payout counts as 0.
    """
    keys = [*C.GROUP, "comm_month"]
    sides = [C.tiered_payout(facts, thresholds).select(*keys, *(F.col("payout") if n == k else F.lit(0).cast("decimal(25,2)").alias("payout") for k in (0, 1)))
             .toDF(*keys, "payout_before", "payout_after") for n, facts in enumerate((before, after))]
    # Adding up instead of joining also meets rows without a month.
    sums = [F.sum(c).cast("decimal(25,2)").alias(c) for c in ("payout_before", "payout_after")]
    both = sides[0].union(sides[1]).groupBy(*keys).agg(*sums)
    return both.withColumn("difference", (F.col("payout_after") - F.col("payout_before")).cast("decimal(25,2)"))


def tier2_eligibility_quickbooks(qb_lines: DataFrame, stored: DataFrame,
                                 thresholds: DataFrame) -> DataFrame:
    """Provisional QuickBooks tier-2 month per rep, line and commission year.

    A line qualifies when stored agency revenue of its rep and line in the same revenue year
    (months up to the latest QuickBooks revenue month stored) plus the line's margin reaches the
    threshold; the provisional date is the earliest qualifying commission month.
    """
    qb = qb_lines.where(F.col("sales_rep").isNotNull()).withColumn("line_key", F.lower("product_line"))
    max_month = (stored.where(F.col("data_source") == "QuickBooks")
                 .groupBy("rev_year").agg(F.max("rev_month").alias("_max_month")))
    prior = (stored.join(max_month, "rev_year")
             .where(F.col("rev_month") <= F.col("_max_month"))
             .groupBy("sales_rep", F.lower("product_line").alias("line_key"), "rev_year")
             .agg(F.sum(F.coalesce("rev_actual", F.lit(0))).alias("_prior")))
    j = qb.join(prior, ["sales_rep", "line_key", "rev_year"], "left")
    j = C.attach_threshold(j, thresholds)
    ok = (F.coalesce("_prior", F.lit(0)) + F.coalesce("rev_actual", F.lit(0))) >= F.col("threshold")
    first = F.min(F.when(ok, F.make_date("comm_year", "comm_month", F.lit(1))))
    return (j.groupBy("sales_rep", "line_key", "comm_year").agg(first.alias("_d"))
            .select("sales_rep", "line_key", "comm_year",
                    F.date_format("_d", "yyyy-MM").alias("tier2_date")))
