"""Approximate aggregates stay within their promised error of the exact values."""

import os

import duckdb

from quotaflow.plans import jobs


def test_distinct_counts_within_five_percent(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in jobs.approx_distinct_lines(spark, base).collect()}
    exact = duckdb.sql(f"""SELECT data_source, comm_year, comm_month, COUNT(DISTINCT row_hash), COUNT(*)
                          FROM '{base}/fact_history.parquet' GROUP BY ALL""").fetchall()
    assert len(exact) == len(got)
    for ds, y, m, distinct, rows in exact:
        est, n = got[(ds, y, m)]
        assert n == rows
        assert abs(est - distinct) <= 0.05 * distinct


def test_percentiles_within_one_percent_of_rank(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = jobs.approx_sales_percentiles(spark, base).collect()
    con = duckdb.connect()
    for r in got:
        vals = [v for (v,) in con.execute(
            f"""SELECT sales_actual FROM '{base}/fact_history.parquet'
                WHERE lower(product_line) = ? AND comm_year IS NOT DISTINCT FROM ? AND sales_actual IS NOT NULL
                ORDER BY 1""", [r["line_key"], r["comm_year"]]).fetchall()]
        n = len(vals)
        assert n == r["rows"]
        for p, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")]:
            v = r[col]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
