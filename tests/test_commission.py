"""Payout, tier dating and pricing against hand-worked cases and brute-force versions."""

import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from quotaflow.operators import commission as C
from quotaflow.schemas import FACT

THRESHOLD_SCHEMA = "row_no long, product_line string, sales_rep string, year int, threshold decimal(15,2)"


def fact_rows(spark, rows):
    """rows: (file_id, row_no, rep, line, comm_year, comm_month, sales, tier1, diff)."""
    full = []
    for f, r, rep, line, y, m, s, t1, d in rows:
        full.append((f, r, "Src", line, rep, None, y, m, y, m,
                     None if s is None else D(str(s)), None,
                     None if t1 is None else D(str(t1)), None if d is None else D(str(d)), None, None))
    return spark.createDataFrame(full, FACT)


# The hand-worked year: four months of one rep and line.
W4_ROWS = [("f", 1, "Ann", "Cygnus", 2025, 1, 400, 12, 4),
           ("f", 2, "Ann", "Cygnus", 2025, 3, 600, 18, 6),
           ("f", 3, "Ann", "Cygnus", 2025, 4, -500, -15, -5),
           ("f", 4, "Ann", "Cygnus", 2025, 6, 100, 3, 1)]


def payouts(spark, rows, threshold):
    th = spark.createDataFrame([] if threshold is None else
                               [(1, "CYGNUS", "ann", 2025, D(str(threshold)))], THRESHOLD_SCHEMA)
    p = C.tiered_payout(fact_rows(spark, rows), th).orderBy("comm_month").collect()
    return [float(r["payout"]) for r in p]


def test_payout_catch_up_and_latch(spark):
    assert payouts(spark, W4_ROWS, 1000) == [12, 28, -20, 4]
    assert payouts(spark, W4_ROWS, 0) == [16, 24, -20, 4]
    assert payouts(spark, W4_ROWS, None) == [12, 18, -15, 3]


def test_stamped_dates_and_alternative_payout(spark):
    th = spark.createDataFrame([(1, "Cygnus", "Ann", 2025, D("1000"))], THRESHOLD_SCHEMA)
    stamped = C.stamp_tier2_dates(fact_rows(spark, W4_ROWS), th).orderBy("comm_month").collect()
    assert [r["tier2_date"] for r in stamped] == [None, "2025-03", "2025-03", "2025-03"]
    rows = [list(r) for r in W4_ROWS]
    rows[3][8] = 9
    facts = fact_rows(spark, [tuple(r) for r in rows]).withColumn(
        "tier2_date", F.when(F.col("comm_month") == 3, "2025-03"))
    alt = C.stamped_payout(facts).collect()[0]["payout"]
    assert float(alt) == 24


def test_row_level_dating_differs_from_monthly_payout(spark):
    rows = [("f", 1, "Ann", "Cygnus", 2025, 2, 1200, 36, 12), ("f", 2, "Ann", "Cygnus", 2025, 2, -400, -12, -4)]
    th = spark.createDataFrame([(1, "Cygnus", "Ann", 2025, D("1000"))], THRESHOLD_SCHEMA)
    stamped = C.stamp_tier2_dates(fact_rows(spark, rows), th).collect()
    assert {r["tier2_date"] for r in stamped} == {"2025-02"}
    assert payouts(spark, rows, 1000) == [24]


def brute_force_hits(rows, thresholds):
    groups = {}
    for f, r, rep, line, y, m, s, *_ in rows:
        groups.setdefault((rep, line.lower(), y), []).append((m, f, r, s or 0))
    out = {}
    for key, items in groups.items():
        t = thresholds.get((key[0].lower(), key[2], key[1]))
        run, hit = 0, None
        for m, f, r, s in sorted(items):
            run += s
            if t is not None and hit is None and run >= t:
                hit = m
        out[key] = hit
    return out


def test_chunked_running_sum_matches_sequential_loop(spark, monkeypatch):
    monkeypatch.setattr(C, "CHUNK_ROWS", 3)
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        rep = rnd.choice(["Ann", "Bo", "Cy"])
        line = rnd.choice(["Cygnus", "cygnus", "Novo"])
        rows.append((rnd.choice(["a", "b", "c"]), i, rep, line, 2025, rnd.randint(1, 12),
                     rnd.choice([None, rnd.randint(-300, 900)]), 1, 1))
    thresholds = {("ann", 2025, "cygnus"): 5000, ("bo", 2025, "cygnus"): 0, ("cy", 2025, "novo"): -10,
                  ("ann", 2025, "novo"): 10 ** 9}
    th = spark.createDataFrame([(i, k[2], k[0], k[1], D(v)) for i, (k, v) in enumerate(thresholds.items())],
                               THRESHOLD_SCHEMA)
    got = {(r["sales_rep"], r["line_key"], r["comm_year"]): r["hit_month"]
           for r in C.tier2_hits(fact_rows(spark, rows), th).collect()}
    assert got == brute_force_hits(rows, thresholds)


def test_pricing_rounds_once_per_line(spark):
    lines = spark.createDataFrame([("Ann", D("10.05")), ("Bo", D("10.05")), (None, D("1"))],
                                  "sales_rep string, rev_actual decimal(15,2)")
    rates = spark.createDataFrame([(2, "Ann", "x", D("0.10"), D("0.30")), (1, "Ann", "x", D("0.5"), D("0.5"))],
                                  "row_no long, sales_rep string, rep_category string, "
                                  "tier1_rate decimal(9,6), tier2_rate decimal(9,6)")
    rates = rates.where("row_no = 2")
    out = {r["sales_rep"]: (r["tier1_amount"], r["tier2_diff"])
           for r in C.price_lines(lines, rates).collect()}
    assert out["Ann"] == (D("1.01"), D("2.01"))
    assert out["Bo"] == (None, None)
    assert out[None] == (None, None)


def test_first_rate_row_wins(spark):
    rates = spark.createDataFrame([(2, "Ann", "x", D("0.2"), D("0.3")), (1, "Ann", "y", D("0.1"), None)],
                                  "row_no long, sales_rep string, rep_category string, "
                                  "tier1_rate decimal(9,6), tier2_rate decimal(9,6)")
    r = C.first_rates(rates).collect()
    assert len(r) == 1 and r[0]["row_no"] == 1 and r[0]["rep_category"] == "y"


def test_line_detail_sums_to_monthly_payout(spark, odd_dir):
    from quotaflow.sources.tables import Tables
    t = Tables(spark, odd_dir)
    lines = C.payout_lines(t.fact_history, t.tier_thresholds).where("comm_month IS NOT NULL")
    per_month = {}
    for r in lines.collect():
        k = (r["sales_rep"], r["line_key"], r["comm_year"])
        per_month[k + (r["comm_month"],)] = per_month.get(k + (r["comm_month"],), D(0)) + r["tier1_amount"]
        if r["diff_paid_month"] is not None:
            key = k + (r["diff_paid_month"],)
            per_month[key] = per_month.get(key, D(0)) + r["tier2_diff"]
    payouts = C.tiered_payout(t.fact_history, t.tier_thresholds).where("comm_month IS NOT NULL").collect()
    for p in payouts:
        k = (p["sales_rep"], p["line_key"], p["comm_year"], p["comm_month"])
        assert per_month.get(k, D(0)) == p["payout"]
