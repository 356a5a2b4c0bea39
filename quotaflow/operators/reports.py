"""Commission reports and the performance dashboard as numeric DataFrames.

Reports are small (years x product lines x months), but every input they read is the whole
fact table; each report is one lazy plan: aggregate facts to the monthly grain, join the small
dimensions, then shape months into columns with conditional aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions.display import attainment, format_money, format_threshold
from quotaflow.functions.labels import canonical_product_line
from quotaflow.session import cut_lineage
from quotaflow.operators.commission import (GROUP, SUM_T, null_safe_join, tiered_payout,
                                            tiered_payout_from_monthly, with_line_key, zero)

MONTH_COLS = [f"m{m:02d}" for m in range(1, 13)]
SUBTOTAL = "Sub-total"


def month_columns(value: str, month: str = "comm_month", fill_zero: bool = True,
                  agg=F.sum) -> list:
    """Twelve aggregates ``m01..m12`` of ``value`` for each month, in one pass."""
    cols = []
    for m in range(1, 13):
        a = agg(F.when(F.col(month) == m, F.col(value)))
        cols.append((zero(a) if fill_zero else a).cast(SUM_T).alias(f"m{m:02d}"))
    return cols


def row_total(cols=MONTH_COLS) -> F.Column:
    total = F.lit(0)
    for c in cols:
        total = total + zero(c)
    return total.cast(SUM_T)


def product_line_labels(facts: DataFrame) -> DataFrame:
    """Per rep, commission year and lower-cased line: the greatest spelling and its label."""
    rows = with_line_key(facts).where(F.col("sales_rep").isNotNull() & F.col("line_key").isNotNull())
    return (rows.groupBy("sales_rep", "comm_year", "line_key")
            .agg(F.max("product_line").alias("raw_label"))
            .withColumn("label", canonical_product_line("raw_label")))


def labelled_payout(facts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Monthly payout with each group's display label, from one pass over the facts."""
    payout = tiered_payout(facts, thresholds, with_label=True)
    return payout.withColumn("label", canonical_product_line("raw_label"))


def commission_report(facts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """All-rep report: payout per (commission year, product line label) and month, plus a
    'Sub-total' row per year. Payout is computed per rep, then summed.

    Label rows and the year's sub-total come out of one rollup over the monthly payouts.
    """
    p = labelled_payout(facts, thresholds)
    r = p.rollup("comm_year", "label").agg(*month_columns("payout"), F.grouping_id().alias("_g"))
    r = r.where(F.col("_g") != 3)
    name = F.when(F.col("_g") == 1, F.lit(SUBTOTAL)).otherwise(F.col("label"))
    return r.select("comm_year", name.alias("product_line"), *MONTH_COLS,
                    row_total().alias("total"))


def rep_commission_report(facts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """One report per rep: payout by label and month, the threshold, and a 'Sub-total' row.

    When several lower-cased lines share a label, the threshold is that of the greatest one;
    the sub-total row carries no threshold.
    """
    p = labelled_payout(facts, thresholds)
    r = (p.rollup("sales_rep", "comm_year", "label")
         .agg(F.max_by("threshold", "line_key").alias("threshold"), *month_columns("payout"),
              F.grouping_id().alias("_g")))
    r = r.where(F.col("_g").isin(0, 1))
    name = F.when(F.col("_g") == 1, F.lit(SUBTOTAL)).otherwise(F.col("label"))
    threshold = F.when(F.col("_g") == 0, F.col("threshold")).cast("decimal(15,2)")
    return r.select("sales_rep", "comm_year", name.alias("product_line"), threshold.alias("threshold"),
                    *MONTH_COLS, row_total().alias("total"))


def format_report(report: DataFrame) -> DataFrame:
    """Money cells as '$1,234.50' text, thresholds blank when missing or not positive."""
    out = [c for c in report.columns if c not in MONTH_COLS + ["total", "threshold"]]
    cols = [F.col(c) for c in out]
    if "threshold" in report.columns:
        cols.append(format_threshold("threshold").alias("threshold"))
    cols += [format_money(c).alias(c) for c in MONTH_COLS + ["total"]]
    return report.select(*cols)


def order_report(report: DataFrame) -> DataFrame:
    """Number report rows: by year (a missing year last); within a year by product line, the
    'Sub-total' row last.

    The position is the row's rank within its year plus the number of rows of earlier years,
    so only the per-year counts (one row per year) are ordered globally.
    """
    is_sub = (F.col("product_line") == SUBTOTAL).cast("int")
    in_year = Window.partitionBy("comm_year").orderBy(is_sub, F.col("product_line"))
    ranked = report.withColumn("_rank", F.row_number().over(in_year))
    years = report.groupBy("comm_year").agg(F.count(F.lit(1)).alias("_n"))
    offsets = years.withColumn(
        "_offset", zero(F.sum("_n").over(Window.orderBy(F.asc_nulls_last("comm_year")).rowsBetween(
            Window.unboundedPreceding, -1))))
    return (null_safe_join(ranked, offsets.select("comm_year", "_offset"), ["comm_year"], "inner")
            .select((F.col("_offset") + F.col("_rank")).cast("bigint").alias("position"),
                    "comm_year", "product_line", "total"))


def fill_months(monthly: DataFrame) -> DataFrame:
    """Pad each (sales_rep, line_key, comm_year) of monthly sums to twelve months with zeros."""
    spine = (monthly.select(*GROUP).distinct()
             .withColumn("comm_month", F.explode(F.sequence(F.lit(1), F.lit(12)))))
    m = monthly.select(*GROUP, "comm_month", "sales_actual", "tier1_amount", "tier2_diff")
    out = null_safe_join(spine, m, [*GROUP, "comm_month"])
    return out.select(*GROUP, "comm_month",
                      *[zero(c).cast(SUM_T).alias(c) for c in ["sales_actual", "tier1_amount",
                                                               "tier2_diff"]])


def add_subtotals(facts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Annual payout per (year, line, rep) with a subtotal per line and a grand total per year."""
    p = tiered_payout(facts, thresholds)
    r = (p.rollup("comm_year", "line_key", "sales_rep")
         .agg(F.sum("payout").cast(SUM_T).alias("payout"), F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, F.lit("detail")).when(F.col("_g") == 1, F.lit("line"))
             .when(F.col("_g") == 3, F.lit("grand")))
    return (r.withColumn("level", level).where(F.col("level").isNotNull())
            .select("comm_year", "line_key", "sales_rep", "level", "payout"))


# --- performance dashboard -------------------------------------------------------------------

def monthly_sales(facts: DataFrame) -> DataFrame:
    """Sales and agency revenue per lower-cased line and revenue month, reps or not."""
    rows = with_line_key(facts).where(F.col("line_key").isNotNull())
    return (rows.groupBy("line_key", "rev_year", "rev_month")
            .agg(F.sum(zero("sales_actual")).cast(SUM_T).alias("sales_actual"),
                 F.sum(zero("rev_actual")).cast(SUM_T).alias("rev_actual"),
                 F.count(F.lit(1)).alias("rows")))


def monthly_objectives(objectives: DataFrame) -> DataFrame:
    """Stored objectives summed per (lower line, rep, year, month); nulls count 0."""
    return (objectives.groupBy(F.lower("product_line").alias("line_key"), "sales_rep", "year", "month")
            .agg(F.sum(zero("objective")).cast(SUM_T).alias("objective")))


def attainment_by_rep(facts: DataFrame, objectives: DataFrame) -> DataFrame:
    """Per objective (rep, line, year, month): actual sales and percent of objective."""
    obj = monthly_objectives(objectives)
    actual = (with_line_key(facts)
              .groupBy("sales_rep", "line_key", F.col("rev_year").alias("year"),
                       F.col("rev_month").alias("month"))
              .agg(F.sum(zero("sales_actual")).alias("actual")))
    out = obj.join(actual, ["sales_rep", "line_key", "year", "month"], "left")
    return out.select("sales_rep", "line_key", "year", "month",
                      zero("actual").cast(SUM_T).alias("actual"), "objective",
                      attainment(zero("actual"), "objective").alias("attainment"))


def _year_month_spine(keys: DataFrame, years) -> DataFrame:
    ym = F.array(*[F.struct(F.lit(y).alias("year"), F.lit(m).alias("month"))
                   for y in years for m in range(1, 13)])
    return keys.withColumn("_ym", F.explode(ym)).select(*keys.columns, "_ym.year", "_ym.month")


def _dashboard(spine: DataFrame, keys: list, sales: DataFrame, payout: DataFrame,
               objective: DataFrame) -> DataFrame:
    on = [*keys, "year", "month"]
    d = (spine.join(sales, on, "left").join(payout, on, "left").join(objective, on, "left"))
    d = d.select(*on, zero("sales_actual").cast(SUM_T).alias("sales_actual"),
                 zero("objective").cast(SUM_T).alias("objective"),
                 zero("rev_actual").cast(SUM_T).alias("rev_actual"),
                 zero("payout").cast(SUM_T).alias("payout"))
    return d.select(*on, "sales_actual", "objective",
                    attainment("sales_actual", "objective").alias("attainment"), "rev_actual",
                    "payout", (F.col("rev_actual") - F.col("payout")).cast(SUM_T).alias("margin"))


DASHBOARD_YEARS = (2024, 2025)


def dashboard_sums(facts: DataFrame, by_rep: bool = False) -> tuple:
    """Revenue-month sales per line and commission-month sums per rep and line, in one pass.

    Both calendars come out of a single grouping-sets aggregation over the facts, stored in the
    checkpoint folder, so the dashboard reads the fact table once. Returns (sales by line and revenue month, monthly
    commission sums by rep, line and commission month).
    """
    f = with_line_key(facts).where(F.col("line_key").isNotNull())
    if by_rep:
        f = f.where(F.col("sales_rep").isNotNull())
    rev_keys = (["sales_rep"] if by_rep else []) + ["line_key", "rev_year", "rev_month"]
    keys = ["line_key", "rev_year", "rev_month", "sales_rep", "comm_year", "comm_month"]
    g = (f.groupingSets([rev_keys, ["sales_rep", "line_key", "comm_year", "comm_month"]], *keys)
         .agg(F.sum(zero("sales_actual")).cast(SUM_T).alias("sales_actual"),
              F.sum(zero("rev_actual")).cast(SUM_T).alias("rev_actual"),
              F.sum(zero("tier1_amount")).cast(SUM_T).alias("tier1_amount"),
              F.sum(zero("tier2_diff")).cast(SUM_T).alias("tier2_diff"),
              F.max("tier2_date").alias("tier2_date"),
              F.grouping("rev_year").alias("_by_commission")))
    # The aggregate is small and read three ways; storing it keeps the fact scan to one
    # (each reader would otherwise get its own column-pruned scan of the facts).
    g = cut_lineage(g)
    sales = (g.where(F.col("_by_commission") == 0)
             .select(*(["sales_rep"] if by_rep else []), "line_key", F.col("rev_year").alias("year"),
                     F.col("rev_month").alias("month"), "sales_actual", "rev_actual"))
    monthly = (g.where((F.col("_by_commission") == 1) & F.col("sales_rep").isNotNull())
               .select(*GROUP, "comm_month", "sales_actual", "tier1_amount", "tier2_diff", "tier2_date"))
    return sales, monthly


def performance_summary(facts: DataFrame, thresholds: DataFrame, objectives: DataFrame,
                        years=DASHBOARD_YEARS) -> DataFrame:
    """Twelve months per (year, line): sales, objective, attainment, revenue, payout, margin."""
    sales, monthly = dashboard_sums(facts)
    spine = _year_month_spine(sales.select("line_key").distinct(), years)
    payout = (tiered_payout_from_monthly(monthly, thresholds)
              .groupBy("line_key", F.col("comm_year").alias("year"), F.col("comm_month").alias("month"))
              .agg(F.sum("payout").alias("payout")))
    obj = (monthly_objectives(objectives).groupBy("line_key", "year", "month")
           .agg(F.sum("objective").alias("objective")))
    return _dashboard(spine, ["line_key"], sales, payout, obj)


def rep_performance_summary(facts: DataFrame, thresholds: DataFrame, objectives: DataFrame,
                            years=DASHBOARD_YEARS) -> DataFrame:
    """The dashboard per rep: that rep's own sales, objective, revenue and payout."""
    sales, monthly = dashboard_sums(facts, by_rep=True)
    pairs = monthly.select("sales_rep", "line_key").union(sales.select("sales_rep", "line_key")).distinct()
    spine = _year_month_spine(pairs, years)
    payout = (tiered_payout_from_monthly(monthly, thresholds)
              .select("sales_rep", "line_key", F.col("comm_year").alias("year"),
                      F.col("comm_month").alias("month"), "payout"))
    obj = monthly_objectives(objectives)
    out = _dashboard(spine, ["sales_rep", "line_key"], sales, payout, obj)
    return out.select("sales_rep", "year", "line_key", "month", "sales_actual", "objective",
                      "attainment", "rev_actual", "payout", "margin")


METRICS = [("Sales Actual", "sales_actual"), ("Sales Objective", "objective"),
           ("% to Objective", "attainment"), ("Revenue Actual", "rev_actual"),
           ("Commission Payout", "payout"), ("Agency Margin", "margin")]


def performance_matrix(summary: DataFrame) -> DataFrame:
    """Six metric rows by twelve month columns per (year, line)."""
    stacked = summary.select(
        "year", "line_key", "month",
        F.explode(F.array(*[F.struct(F.lit(name).alias("metric"),
                                     F.col(col).cast(SUM_T).alias("value"))
                            for name, col in METRICS])).alias("_m"))
    stacked = stacked.select("year", "line_key", "month", "_m.metric", "_m.value")
    is_sales = F.col("metric") == "Sales Actual"
    return (stacked.groupBy("year", "line_key", "metric")
            .agg(*month_columns("value", month="month", fill_zero=False, agg=F.max),
                 F.when(F.max(is_sales.cast("int")) == 1,
                        F.sum(F.greatest(F.col("value"), F.lit(0)))).cast(SUM_T).alias("chart_sales")))


def ytd_totals(summary: DataFrame) -> DataFrame:
    """Whole-year totals per (year, line); 'year to date' has no cut-off date."""
    return (summary.groupBy("year", "line_key")
            .agg(*[zero(F.sum(c)).cast(SUM_T).alias(c)
                   for c in ["sales_actual", "rev_actual", "margin", "payout"]]))
