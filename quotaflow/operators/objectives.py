"""Monthly objectives: the wide sheet as typed, its long form, and the editor's matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.cells import strip_ws
from quotaflow.functions.numbers import parse_money
from quotaflow.operators.reports import MONTH_COLS, row_total
from quotaflow.operators.rows import contains_marker
from quotaflow.schemas import MONTHS

SUM_T = "decimal(25,2)"


def first_objectives(objectives: DataFrame) -> DataFrame:
    """The first stored row (lowest row_no) per exact (product_line, sales_rep, year, month)."""
    return (objectives.groupBy("product_line", "sales_rep", "year", "month")
            .agg(F.min_by("objective", "row_no").alias("objective")))


def pivot_objectives(objectives: DataFrame) -> DataFrame:
    """One row per (product_line, sales_rep, year): twelve month columns and the annual sum."""
    first = first_objectives(objectives)
    months = [F.max(F.when(F.col("month") == m, F.col("objective"))).cast("decimal(15,2)")
              .alias(f"m{m:02d}") for m in range(1, 13)]
    p = first.groupBy("product_line", "sales_rep", "year").agg(*months)
    return p.withColumn("total", row_total())


def objective_matrix(objectives: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Editor view per year: line x rep with threshold, months and total, plus line subtotals."""
    p = pivot_objectives(objectives)
    th = (thresholds.groupBy("product_line", "sales_rep", "year")
          .agg(F.min_by("threshold", "row_no").alias("threshold")))
    body = p.join(th, ["product_line", "sales_rep", "year"], "left")
    cols = ["year", "product_line", "sales_rep", "threshold", *MONTH_COLS, "total"]
    body = body.select("year", "product_line", "sales_rep", "threshold",
                       *[F.col(c).cast(SUM_T).alias(c) for c in MONTH_COLS], "total")
    sub = (body.groupBy("year", "product_line")
           .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(SUM_T).alias(c) for c in MONTH_COLS],
                F.sum("total").cast(SUM_T).alias("total"))
           .withColumn("sales_rep", F.lit("Subtotal"))
           .withColumn("threshold", F.lit(None).cast("decimal(15,2)")))
    return body.select(*cols).unionByName(sub.select(*cols))


def unpivot_objective_sheet(sheet: DataFrame, year: int) -> DataFrame:
    """The wide sheet as rows: 'objective' per month and 'threshold' per row.

    Subtotal rows (product line containing 'total') and rows repeating an earlier row in
    every column but row_no are dropped; money text becomes decimals; blanks are skipped.
    """
    s = sheet.where(~contains_marker(F.col("product_line"), "total"))
    value_cols = [c for c in sheet.columns if c != "row_no"]
    s = s.groupBy(*value_cols).agg(F.min("row_no").alias("row_no"))
    def money(c):
        return parse_money(F.col(c), strip="$,")

    parts = F.array(
        F.struct(F.lit("threshold").alias("kind"), F.lit(None).cast("int").alias("month"),
                 money("threshold").alias("amount")),
        *[F.struct(F.lit("objective").alias("kind"), F.lit(i + 1).alias("month"),
                   money(m).alias("amount")) for i, m in enumerate(MONTHS)])
    long = s.select(strip_ws("product_line").alias("product_line"),
                    strip_ws("sales_rep").alias("sales_rep"), F.explode(parts).alias("p"))
    return (long.where(F.col("p.amount").isNotNull())
            .select("p.kind", "product_line", "sales_rep", F.lit(year).alias("year"), "p.month",
                    "p.amount"))


def replace_year(stored: DataFrame, new_rows: DataFrame, year: int) -> DataFrame:
    """Stored rows of other years unchanged plus the new rows of ``year``."""
    keep = stored.where(F.col("year").isNull() | (F.col("year") != year))
    return keep.unionByName(new_rows, allowMissingColumns=True)


def objectives_for_year(sheet_rows: DataFrame) -> DataFrame:
    return (sheet_rows.where(F.col("kind") == "objective")
            .select(F.lit(None).cast("bigint").alias("row_no"), "product_line", "sales_rep", "year",
                    "month", F.col("amount").alias("objective")))


def thresholds_for_year(sheet_rows: DataFrame) -> DataFrame:
    return (sheet_rows.where(F.col("kind") == "threshold")
            .select(F.lit(None).cast("bigint").alias("row_no"), "product_line", "sales_rep", "year",
                    F.col("amount").alias("threshold")))


def replace_objective_year(spark, objectives_path: str, thresholds_path: str, sheet_rows: DataFrame,
                           year: int) -> None:
    """Store a year's sheet: its objectives and thresholds replace that year in both tables.

    Both tables are partitioned by year, so only the year's partition is rewritten and other
    years stay in place. Stored rows of the year are all removed, even for pairs the sheet no
    longer lists.
    """
    from quotaflow.sources.sinks import replace_year
    replace_year(spark, objectives_path, objectives_for_year(sheet_rows), year)
    replace_year(spark, thresholds_path, thresholds_for_year(sheet_rows), year)
