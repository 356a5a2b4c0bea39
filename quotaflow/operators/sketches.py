"""Approximate aggregates: quantiles and distinct counts in one pass with bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quantile sketch accuracy: rank error at most 1/ACCURACY of the group size.
ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch. 0.0022 gives 2^18 registers per
# group (about 200 KB): small groups are then counted by linear counting with a collision
# chance well under 0.1%, so a count of 20 is still exact and large counts stay within 1%.
DISTINCT_RSD = 0.0022


def approx_sales_percentiles(facts: DataFrame) -> DataFrame:
    """Quartiles and 95th percentile of line sales per lower-cased line and commission year."""
    f = facts.where(F.col("sales_actual").isNotNull() & F.col("product_line").isNotNull())
    q = F.percentile_approx("sales_actual", [0.25, 0.5, 0.75, 0.95], ACCURACY)
    g = (f.groupBy(F.lower("product_line").alias("line_key"), "comm_year")
         .agg(q.alias("q"), F.count(F.lit(1)).alias("rows")))
    return g.select("line_key", "comm_year",
                    *[F.col("q")[i].cast("decimal(15,2)").alias(n)
                      for i, n in enumerate(["p25", "p50", "p75", "p95"])], "rows")


def approx_distinct_lines(facts: DataFrame) -> DataFrame:
    """Approximate distinct line fingerprints per source and commission month, exact rows."""
    return (facts.groupBy("data_source", "comm_year", "comm_month")
            .agg(F.approx_count_distinct("row_hash", DISTINCT_RSD).alias("distinct_hashes"),
                 F.count(F.lit(1)).alias("rows")))
