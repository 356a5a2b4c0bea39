"""Two-tier commission: monthly sums, thresholds, catch-up payout and tier-2 dating.

Reps earn ``tier1_rate`` of agency revenue until their cumulative customer sales for a product
line in a commission year reach a threshold; from then on they earn ``tier2_rate``, and the
month that reaches it also pays every difference deferred so far in the year.

All rules are expressed as aggregations and windows. Fact rows are first aggregated to a
(rep, line, year, month) grain with map-side partial aggregation, so a rep that owns a large
share of all rows never lands whole in one task; windows then run over at most twelve rows
per group. Tier-2 dating needs a row-level running sum, which is computed in several levels of
bounded parts (see :func:`tier2_hits`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions.dates import period_text

GROUP = ["sales_rep", "line_key", "comm_year"]
SUM_T = "decimal(25,2)"

# Rows per ordered chunk in the row-level running sum; bounds the rows any one window task
# holds in memory whatever the size of a rep's group.
CHUNK_ROWS = 4096


def zero(c) -> F.Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list, how: str = "left") -> DataFrame:
    """Join on keys where null matches null (a fact group may lack its commission year)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def with_line_key(facts: DataFrame) -> DataFrame:
    return facts.withColumn("line_key", F.lower("product_line"))


MONTHLY_COLUMNS = [*GROUP, "comm_month", "sales_actual", "tier1_amount", "tier2_diff", "tier2_date"]


def monthly_commission(facts: DataFrame, with_label: bool = False) -> DataFrame:
    """Sales, tier-1 and tier-2 difference per rep, lower-cased line and commission month.

    With ``with_label`` the greatest product-line spelling of the month is kept as
    ``raw_label`` too, so reports get their labels from the same single pass over the facts.
    """
    rows = with_line_key(facts).where(F.col("sales_rep").isNotNull() & F.col("line_key").isNotNull())
    extra = [F.max("product_line").alias("raw_label")] if with_label else []
    return (rows.groupBy(*GROUP, "comm_month")
            .agg(F.sum(zero("sales_actual")).cast(SUM_T).alias("sales_actual"),
                 F.sum(zero("tier1_amount")).cast(SUM_T).alias("tier1_amount"),
                 F.sum(zero("tier2_diff")).cast(SUM_T).alias("tier2_diff"),
                 F.max("tier2_date").alias("tier2_date"), *extra))


def threshold_lookup(thresholds: DataFrame) -> DataFrame:
    """One threshold per (lower rep, year, lower line): the lowest sheet row wins."""
    return (thresholds
            .select(F.lower("sales_rep").alias("rep_key"), F.col("year").alias("comm_year"),
                    F.lower("product_line").alias("line_key"), "threshold", "row_no")
            .groupBy("rep_key", "comm_year", "line_key")
            .agg(F.min_by("threshold", "row_no").alias("threshold"),
                 F.min("row_no").alias("threshold_row_no")))


def attach_threshold(groups: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Give each (sales_rep, line_key, comm_year) row its threshold, or null (never reached)."""
    lookup = threshold_lookup(thresholds)
    return (groups.withColumn("rep_key", F.lower("sales_rep"))
            .join(lookup, ["rep_key", "comm_year", "line_key"], "left")
            .drop("rep_key"))


def fact_groups(facts: DataFrame) -> DataFrame:
    """Distinct (sales_rep, line_key, comm_year) of facts with a rep and a product line."""
    return (with_line_key(facts)
            .where(F.col("sales_rep").isNotNull() & F.col("line_key").isNotNull())
            .select(*GROUP).distinct())


def tiered_payout_from_monthly(monthly: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Catch-up payout per group month from monthly sums (see module doc).

    Months are taken in ascending order with a missing month last, as SQL sorts them.
    """
    m = attach_threshold(monthly, thresholds)
    w = Window.partitionBy(*GROUP).orderBy(F.asc_nulls_last("comm_month"))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*GROUP)
    m = (m.withColumn("_pos", F.row_number().over(w))
          .withColumn("cum_sales", F.sum("sales_actual").over(running).cast(SUM_T))
          .withColumn("cum_diff", F.sum("tier2_diff").over(running))
          .withColumn("_hit", F.min(F.when(F.col("cum_sales") >= F.col("threshold"),
                                           F.col("_pos"))).over(whole)))
    extra = (F.when(F.col("_hit").isNull() | (F.col("_pos") < F.col("_hit")), F.lit(0))
             .when(F.col("_pos") == F.col("_hit"), F.col("cum_diff"))
             .otherwise(F.col("tier2_diff")))
    label = [F.max("raw_label").over(whole).alias("raw_label")] if "raw_label" in m.columns else []
    return m.select(*GROUP, "comm_month", "sales_actual", "cum_sales",
                    (F.col("tier1_amount") + extra).cast(SUM_T).alias("payout"),
                    (F.col("_hit").isNotNull() & (F.col("_pos") >= F.col("_hit"))).alias("reached"),
                    "tier1_amount", "tier2_diff", "threshold", *label)


def tiered_payout(facts: DataFrame, thresholds: DataFrame, with_label: bool = False) -> DataFrame:
    """Monthly payout with tier-2 catch-up for every rep, line and commission year.

    With ``with_label`` each row also carries its group's greatest product-line spelling.
    """
    return tiered_payout_from_monthly(monthly_commission(facts, with_label), thresholds)


def join_runs(parts: DataFrame, keys: list, order: list) -> DataFrame:
    """Consecutive parts of a running sum as one per ``keys``: their ``total`` and the greatest sum on the way (``peak``)."""
    before = Window.partitionBy(*keys).orderBy(*[F.asc_nulls_last(c) for c in order]).rowsBetween(
        Window.unboundedPreceding, -1)
    return (parts.withColumn("peak", zero(F.sum("total").over(before)) + F.col("peak"))
            .groupBy(*keys).agg(F.sum("total").cast(SUM_T).alias("total"), F.max("peak").cast(SUM_T).alias("peak")))


def tier2_hits(facts: DataFrame, thresholds: DataFrame, scope: tuple = ()) -> DataFrame:
    """Per group, the month whose rows first take the row-level running sum to the threshold.

    Rows are ordered by (comm_month, file_id, row_no). The month of the first qualifying row is
    the smallest month holding any row whose running sum reaches the threshold. No task orders a
    whole group: rows become chunks of consecutive positions (at most ``CHUNK_ROWS`` each), chunks
    become blocks (range partitions, so many small files are spread too), and only a group's
    blocks are ordered together. Each level keeps the total and the greatest running sum: a month
    holds a qualifying row exactly when the totals before it plus that sum reach the threshold.
    Columns in ``scope`` (never null) separate groups further.
    Returns the scope, sales_rep, line_key, comm_year, threshold, hit_month, group_sales.
    """
    group = [*scope, *GROUP]
    sales = zero("sales_actual")
    rows = (with_line_key(facts)
            .where(F.col("sales_rep").isNotNull() & F.col("line_key").isNotNull())
            .select(*group, "comm_month", "file_id", "row_no", sales.alias("total"), sales.alias("peak"),
                    F.floor(F.col("row_no") / F.lit(CHUNK_ROWS)).alias("chunk")))
    chunks = join_runs(rows, [*group, "comm_month", "file_id", "chunk"], ["row_no"])
    spread = chunks.repartitionByRange(*[F.asc_nulls_last(c) for c in (*group, "comm_month", "file_id", "chunk")])
    blocks = join_runs(spread.withColumn("block", F.spark_partition_id()), [*group, "comm_month", "block"], ["file_id", "chunk"])
    before = Window.partitionBy(*group).orderBy(F.asc_nulls_last("comm_month"), "block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = attach_threshold(blocks.withColumn("earlier", zero(F.sum("total").over(before))), thresholds)
    return (blocks.groupBy(*group)
            .agg(F.first("threshold").alias("threshold"),
                 F.min(F.when(F.col("earlier") + F.col("peak") >= F.col("threshold"),
                              F.col("comm_month"))).alias("hit_month"),
                 F.sum("total").cast(SUM_T).alias("group_sales")))


def stamp_from_hits(facts: DataFrame, hits: DataFrame, scope: tuple = ()) -> DataFrame:
    """Fact rows dated by the hit month of their group ('YYYY-MM', from that month on)."""
    keys = [*scope, *GROUP]
    out = with_line_key(facts).join(hits.select(*keys, "hit_month"), keys, "left")
    stamp = F.when(F.col("comm_month") >= F.col("hit_month"),
                   period_text(F.col("comm_year"), F.col("hit_month")))
    return out.withColumn("tier2_date", stamp).drop("hit_month", "line_key")


def stamp_tier2_dates(facts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Every fact row with its recomputed tier-2 date."""
    return stamp_from_hits(facts, tier2_hits(facts, thresholds))


def tier2_status(facts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per group: reached (and when), not reached, or threshold missing."""
    h = tier2_hits(facts, thresholds)
    status = (F.when(F.col("threshold").isNull(), F.lit("threshold missing"))
              .when(F.col("hit_month").isNotNull(), F.lit("reached"))
              .otherwise(F.lit("not reached")))
    return h.select(*GROUP, status.alias("status"), F.col("hit_month").alias("reached_month"),
                    "group_sales", "threshold")


def stamped_payout(facts: DataFrame) -> DataFrame:
    """Annual payout that adds a row's difference only from its stored tier-2 date on."""
    rows = with_line_key(facts).where(F.col("sales_rep").isNotNull())
    counts = (F.col("tier2_date").isNotNull()
              & (period_text(F.col("comm_year"), F.col("comm_month")) >= F.col("tier2_date")))
    return (rows.groupBy(*GROUP)
            .agg((F.sum(zero("tier1_amount"))
                  + zero(F.sum(F.when(counts, zero("tier2_diff"))))).cast(SUM_T).alias("payout")))


def first_rates(rates: DataFrame) -> DataFrame:
    """One rate row per exact rep name: the first by sheet order."""
    return (rates.groupBy("sales_rep")
            .agg(F.min_by(F.struct("row_no", "rep_category", "tier1_rate", "tier2_rate"), "row_no")
                 .alias("r"))
            .select("r.row_no", "sales_rep", "r.rep_category", "r.tier1_rate", "r.tier2_rate"))


def price_lines(lines: DataFrame, rates: DataFrame, rev_col: str = "rev_actual") -> DataFrame:
    """Tier-1 commission and tier-2 difference per line at the rep's current rates.

    ``tier1 = round(rev * r1, 2)`` and ``diff = round(rev * r2 - rev * r1, 2)``, each rounded
    once, half away from zero, on exact decimals. Missing rates or values give null.
    """
    r = first_rates(rates).select("sales_rep", F.col("tier1_rate").alias("_r1"), F.col("tier2_rate").alias("_r2"))
    rev = F.col(rev_col)
    priced = lines.join(r, "sales_rep", "left")
    return (priced
            .withColumn("tier1_amount", F.round(rev * F.col("_r1"), 2).cast("decimal(15,2)"))
            .withColumn("tier2_diff", F.round(rev * F.col("_r2") - rev * F.col("_r1"), 2)
                        .cast("decimal(15,2)"))
            .drop("_r1", "_r2"))


def payout_reconciliation(facts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Catch-up payout against the closed form and the stamped-date payout per group."""
    p = tiered_payout(facts, thresholds)
    g = (p.groupBy(*GROUP)
         .agg(F.sum("payout").cast(SUM_T).alias("catchup_total"),
              (F.sum("tier1_amount")
               + F.when(F.max(F.col("reached").cast("int")) == 1, F.sum("tier2_diff"))
               .otherwise(F.lit(0))).cast(SUM_T).alias("closed_form")))
    s = stamped_payout(facts).withColumnRenamed("payout", "stamped_total")
    out = null_safe_join(g, s, GROUP).withColumn("stamped_total", zero("stamped_total").cast(SUM_T))
    return out.withColumn("differs", F.col("stamped_total") != F.col("catchup_total"))


def payout_lines(facts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Each fact line's share of the catch-up payout: what it pays and in which month.

    A line always pays its tier-1 amount in its own commission month. Its tier-2 difference is
    paid in the month the group reaches its threshold when the line is from that month or
    earlier (the catch-up), in its own month when later, and never when the group does not
    reach the threshold that year. Summed per group month this gives the monthly payout.
    """
    p = tiered_payout(facts, thresholds)
    hits = p.groupBy(*GROUP).agg(F.min(F.when(F.col("reached"), F.col("comm_month"))).alias("_hit"))
    rows = with_line_key(facts).where(F.col("sales_rep").isNotNull() & F.col("line_key").isNotNull())
    j = null_safe_join(rows, hits, GROUP)
    paid_month = F.when(F.col("_hit").isNotNull() & F.col("comm_month").isNotNull(),
                        F.greatest(F.col("comm_month"), F.col("_hit")))
    status = (F.when(F.col("_hit").isNull(), F.lit("lapsed"))
              .when(F.col("comm_month") < F.col("_hit"), F.lit("deferred"))
              .when(F.col("comm_month") == F.col("_hit"), F.lit("released"))
              .otherwise(F.lit("paid")))
    return j.select("file_id", "row_no", *GROUP, "comm_month", "sales_actual",
                    zero("tier1_amount").cast("decimal(15,2)").alias("tier1_amount"),
                    zero("tier2_diff").cast("decimal(15,2)").alias("tier2_diff"),
                    status.alias("diff_status"), paid_month.alias("diff_paid_month"))
