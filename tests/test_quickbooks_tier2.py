"""The provisional tier-2 month of QuickBooks lines on hand-worked rows, made up for the test."""

from decimal import Decimal

from quotaflow.plans.ingest import tier2_eligibility_quickbooks
from quotaflow.schemas import TIER_THRESHOLDS

COLUMNS = "data_source string, sales_rep string, product_line string, rev_year int, rev_month int, comm_year int, comm_month int, rev_actual decimal(15,2)"


def table(spark, rows):
    return spark.createDataFrame([(*r[:-1], None if r[-1] is None else Decimal(r[-1])) for r in rows], COLUMNS)


def test_first_month_that_reaches_the_threshold(spark):
    stored = table(spark, [("QuickBooks", "ann", "A", 2025, 2, 2025, 2, 30), ("Novo", "ann", "a", 2025, 1, 2025, 1, 40), ("Novo", "ann", "A", 2025, 3, 2025, 3, 999),
                           ("Novo", "ann", "A", 2024, 1, 2024, 1, 999), ("Novo", "ann", "A", 2025, 2, 2025, 2, None)])
    lines = table(spark, [("QuickBooks", "ann", "A", 2025, 3, 2025, 6, 30), ("QuickBooks", "ann", "A", 2025, 3, 2025, 5, 31), ("QuickBooks", "ann", "a", 2025, 3, 2025, 4, 29),
                          ("QuickBooks", "bob", "A", 2025, 3, 2025, 4, 99), ("QuickBooks", "bob", "B", 2025, 3, 2025, 4, 500), ("QuickBooks", None, "A", 2025, 3, 2025, 4, 500)])
    thresholds = spark.createDataFrame([(1, "A", "Ann", 2025, Decimal(100)), (2, "A", "bob", 2025, Decimal(100))], TIER_THRESHOLDS)
    got = {tuple(r)[:2]: r["tier2_date"] for r in tier2_eligibility_quickbooks(lines, stored, thresholds).collect()}
    # Earlier sales of ann's line are 70: months after the last QuickBooks month and other years don't count.
    assert got == {("ann", "a"): "2025-05", ("bob", "a"): None, ("bob", "b"): None}
