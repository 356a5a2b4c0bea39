"""Read-side jobs over the stored fact table and dimensions.

Every job takes ``(spark, base)`` where ``base`` is the folder of the stored Parquet tables,
and returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.functions.dates import month_name, month_start, period_text
from quotaflow.functions.hashing import FACT_HASH_COLUMNS, row_hash
from quotaflow.functions.labels import canonical_product_line, title_case
from quotaflow.operators import commission as C
from quotaflow.operators import reports as R
from quotaflow.sources import tables as T
from quotaflow.sources.tables import Tables


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


def monthly_commission(spark: SparkSession, base: str) -> DataFrame:
    """Sales, tier-1 and tier-2 difference per rep, line and commission month."""
    return C.monthly_commission(_t(spark, base).fact_history).select(*C.MONTHLY_COLUMNS)


def attach_threshold(spark: SparkSession, base: str) -> DataFrame:
    """Each rep, product line and commission year of the facts with its tier-2 threshold."""
    t = _t(spark, base)
    return C.attach_threshold(C.fact_groups(t.fact_history), t.tier_thresholds)


def tiered_payout(spark: SparkSession, base: str) -> DataFrame:
    """Monthly payout with tier-2 catch-up."""
    t = _t(spark, base)
    return (C.tiered_payout(t.fact_history, t.tier_thresholds)
            .select(*C.GROUP, "comm_month", "sales_actual", "cum_sales", "payout", "reached"))


def commission_report(spark: SparkSession, base: str) -> DataFrame:
    """All-rep commission report by product line label and month, with sub-totals."""
    t = _t(spark, base)
    return R.commission_report(t.fact_history, t.tier_thresholds)


def rep_commission_report(spark: SparkSession, base: str) -> DataFrame:
    """Commission report of each rep, with thresholds and sub-totals."""
    t = _t(spark, base)
    return R.rep_commission_report(t.fact_history, t.tier_thresholds)


def format_report(spark: SparkSession, base: str) -> DataFrame:
    """The per-rep commission report formatted as display text."""
    return R.format_report(rep_commission_report(spark, base))


def order_report(spark: SparkSession, base: str) -> DataFrame:
    """The all-rep report in display order, numbered."""
    return R.order_report(commission_report(spark, base))


def stamp_tier2_dates(spark: SparkSession, base: str) -> DataFrame:
    """Every fact row with its recomputed tier-2 date."""
    t = _t(spark, base)
    return C.stamp_tier2_dates(t.fact_history, t.tier_thresholds).select(
        "file_id", "row_no", "data_source", "tier2_date")


def tier2_status(spark: SparkSession, base: str) -> DataFrame:
    """Whether and when each rep-line-year reached tier 2."""
    t = _t(spark, base)
    return C.tier2_status(t.fact_history, t.tier_thresholds)


def stamped_payout(spark: SparkSession, base: str) -> DataFrame:
    """Annual payout using the stored tier-2 dates."""
    return C.stamped_payout(_t(spark, base).fact_history)


def price_fact_lines(spark: SparkSession, base: str) -> DataFrame:
    """Each fact row priced at its rep's current rates."""
    t = _t(spark, base)
    facts = t.fact_history.select("file_id", "row_no", "sales_rep", "rev_actual")
    return C.price_lines(facts, t.rep_rates).select("file_id", "row_no", "sales_rep", "rev_actual",
                                                     "tier1_amount", "tier2_diff")


def rep_statement_lines(spark: SparkSession, base: str) -> DataFrame:
    """Line-level detail behind each rep's monthly payout: tier-1 and when its tier-2 difference pays."""
    t = _t(spark, base)
    return C.payout_lines(t.fact_history, t.tier_thresholds)


def payout_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Catch-up payout against the closed form and the stamped-date payout."""
    t = _t(spark, base)
    return C.payout_reconciliation(t.fact_history, t.tier_thresholds)


def fill_months(spark: SparkSession, base: str) -> DataFrame:
    """Monthly commission sums padded to twelve months."""
    return R.fill_months(C.monthly_commission(_t(spark, base).fact_history))


def add_subtotals(spark: SparkSession, base: str) -> DataFrame:
    """Annual payout per rep with line subtotals and a grand total."""
    t = _t(spark, base)
    return R.add_subtotals(t.fact_history, t.tier_thresholds)


def product_line_labels(spark: SparkSession, base: str) -> DataFrame:
    """Product lines per rep and year, grouped without case, with display labels."""
    return R.product_line_labels(_t(spark, base).fact_history).select(
        "sales_rep", "comm_year", "line_key", "raw_label", "label")


def monthly_sales(spark: SparkSession, base: str) -> DataFrame:
    """Sales and revenue per product line and revenue month."""
    return R.monthly_sales(_t(spark, base).fact_history)


def monthly_objectives(spark: SparkSession, base: str) -> DataFrame:
    """Stored objectives summed per line, rep, year and month."""
    return R.monthly_objectives(_t(spark, base).rep_objectives)


def attainment(spark: SparkSession, base: str) -> DataFrame:
    """Percent of objective reached per rep, line and month."""
    t = _t(spark, base)
    return R.attainment_by_rep(t.fact_history, t.rep_objectives)


def performance_summary(spark: SparkSession, base: str) -> DataFrame:
    """Twelve-month dashboard per year and product line."""
    t = _t(spark, base)
    return R.performance_summary(t.fact_history, t.tier_thresholds, t.rep_objectives)


def rep_performance_summary(spark: SparkSession, base: str) -> DataFrame:
    """Twelve-month dashboard per rep, year and product line."""
    t = _t(spark, base)
    return R.rep_performance_summary(t.fact_history, t.tier_thresholds, t.rep_objectives)


def performance_matrix(spark: SparkSession, base: str) -> DataFrame:
    """The dashboard as six metric rows by twelve months."""
    return R.performance_matrix(performance_summary(spark, base))


def ytd_totals(spark: SparkSession, base: str) -> DataFrame:
    """Whole-year totals of the dashboard."""
    return R.ytd_totals(performance_summary(spark, base))


def scan_fact_table(spark: SparkSession, base: str) -> DataFrame:
    """The stored fact table, reporting columns only."""
    return T.scan_fact_table(_t(spark, base).fact_history)


def period_parts(spark: SparkSession, base: str) -> DataFrame:
    """Year, month, period text, month start and month name of each revenue date."""
    d = _t(spark, base).fact_history.select("rev_date").where(F.col("rev_date").isNotNull()).distinct()
    return d.select("rev_date", F.year("rev_date").alias("year"), F.month("rev_date").alias("month"),
                    period_text(F.year("rev_date"), F.month("rev_date")).alias("period"),
                    month_start("rev_date").alias("month_start"),
                    month_name(F.month("rev_date")).alias("month_name"))


def row_hash_job(spark: SparkSession, base: str) -> DataFrame:
    """SHA-256 fingerprint of each stored fact line."""
    f = _t(spark, base).fact_history
    return f.select("file_id", "row_no", row_hash(*FACT_HASH_COLUMNS).alias("hash"))


def canonical_product_line_job(spark: SparkSession, base: str) -> DataFrame:
    """Display label and title of every product-line spelling in facts, thresholds, objectives."""
    t = _t(spark, base)
    names = (t.fact_history.select("product_line")
             .union(t.tier_thresholds.select("product_line"))
             .union(t.rep_objectives.select("product_line"))
             .where(F.col("product_line").isNotNull()).distinct())
    label = canonical_product_line("product_line")
    return names.select("product_line", label.alias("label"), title_case(label).alias("title"))


# --- dimensions, access and checks ------------------------------------------------------------

def attribute_rep(spark: SparkSession, base: str) -> DataFrame:
    """Territory owner of every key on the 1st and 15th of each month, 2024-01 to 2026-06."""
    from quotaflow.operators.attribution import resolve_reps, territory_for
    terr = _t(spark, base).rep_territory
    keys = territory_for(terr).select(F.col("source").alias("_src"), "_key").distinct()
    dates = F.array(*[F.lit(f"{y:04d}-{m:02d}-{d:02d}").cast("date")
                      for y in (2024, 2025, 2026) for m in range(1, 13) for d in (1, 15)
                      if (y, m) <= (2026, 6)])
    probes = keys.withColumn("_date", F.explode(dates))
    t = territory_for(terr)
    out = resolve_reps(probes, t, source_col="_src")
    return out.select(F.col("_src").alias("source"), F.col("_key").alias("field_value"),
                      F.col("_date").alias("probe_date"), F.col("_rep").alias("sales_rep"),
                      F.col("_trow").alias("territory_row_no"))


def attribute_rep_undated(spark: SparkSession, base: str) -> DataFrame:
    """First territory rep of each trimmed key, ignoring source and dates."""
    from quotaflow.operators.attribution import attribute_rep_undated as undated
    return undated(_t(spark, base).rep_territory)


def territory_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """Validity segments covered by more than one territory row, with the winning row."""
    from quotaflow.operators.attribution import territory_overlaps as overlaps
    return overlaps(_t(spark, base).rep_territory)


def service_line_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Service line to product line, the last listed mapping winning."""
    from quotaflow.operators.attribution import service_line_lookup as lookup
    return lookup(_t(spark, base).service_lines)


def dedupe_rates(spark: SparkSession, base: str) -> DataFrame:
    """One rate row per rep, the first by sheet order."""
    return C.first_rates(_t(spark, base).rep_rates)


def unknown_reps(spark: SparkSession, base: str) -> DataFrame:
    """Rep names in facts with no rate row."""
    from quotaflow.operators.quality import unknown_reps as check
    t = _t(spark, base)
    return check(t.fact_history, t.rep_rates)


def validate_territory(spark: SparkSession, base: str) -> DataFrame:
    """Problems of the territory sheet, per row."""
    from quotaflow.operators.quality import validate_territory as check
    t = _t(spark, base)
    return check(t.rep_territory, t.rep_rates)


def validate_rates(spark: SparkSession, base: str) -> DataFrame:
    """Rate rows breaking the required and range rules."""
    from quotaflow.operators.quality import validate_rates as check
    return check(_t(spark, base).rep_rates)


def late_lines(spark: SparkSession, base: str) -> DataFrame:
    """Rows recognised more than three months before they are paid, per source and month."""
    from quotaflow.operators.quality import late_lines as check
    return check(_t(spark, base).fact_history)


def attribution_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Share of monthly sales with no rep or a rep without rates."""
    from quotaflow.operators.quality import attribution_coverage as check
    t = _t(spark, base)
    return check(t.fact_history, t.rep_rates)


def effective_uploads(spark: SparkSession, base: str) -> DataFrame:
    """The upload that counts per source and commission month."""
    from quotaflow.operators.quality import effective_uploads as pick
    return pick(_t(spark, base).statement_uploads)


def dimension_values(spark: SparkSession, base: str) -> DataFrame:
    """Selector lists of reps, commission years and product lines."""
    from quotaflow.operators.access import dimension_values as dims
    return dims(_t(spark, base).fact_history)


def upload_status_grid(spark: SparkSession, base: str) -> DataFrame:
    """Data-received flags by product line and month."""
    from quotaflow.operators.access import upload_status_grid as grid
    return grid(_t(spark, base).line_status)


def scope_to_viewer(spark: SparkSession, base: str) -> DataFrame:
    """Fact rows visible to each viewer."""
    from quotaflow.operators.access import scope_to_viewer as scope
    t = _t(spark, base)
    return scope(t.fact_history, t.rep_access)


SLICE_YEAR = 2025
SLICE_LINE = "cygnus"


def slice_facts(spark: SparkSession, base: str) -> DataFrame:
    """Facts of 2025 on both calendars for the busiest rep and the Cygnus line."""
    from quotaflow.operators.access import slice_facts as sl
    from quotaflow.operators.access import top_rep
    f = _t(spark, base).fact_history
    return sl(f, SLICE_YEAR, SLICE_LINE, top_rep(f))


def approx_sales_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate sales quartiles and 95th percentile per line and year."""
    from quotaflow.operators.sketches import approx_sales_percentiles as q
    return q(_t(spark, base).fact_history)


def approx_distinct_lines(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct fingerprints per source and commission month."""
    from quotaflow.operators.sketches import approx_distinct_lines as d
    return d(_t(spark, base).fact_history)


# --- objectives -------------------------------------------------------------------------------

OBJECTIVE_YEAR = 2026


def pivot_objectives(spark: SparkSession, base: str) -> DataFrame:
    """Objectives as one row per line, rep and year with twelve months."""
    from quotaflow.operators.objectives import pivot_objectives as pivot
    return pivot(_t(spark, base).rep_objectives)


def objective_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Objectives editor view with thresholds and line subtotals."""
    from quotaflow.operators.objectives import objective_matrix as matrix
    t = _t(spark, base)
    return matrix(t.rep_objectives, t.tier_thresholds)


def unpivot_objective_sheet(spark: SparkSession, base: str) -> DataFrame:
    """The wide objectives sheet of 2026 as monthly objectives and thresholds."""
    from quotaflow.operators.objectives import unpivot_objective_sheet as unpivot
    return unpivot(_t(spark, base).objective_sheet, OBJECTIVE_YEAR)
