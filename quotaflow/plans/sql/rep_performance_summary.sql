WITH m AS (
  SELECT sales_rep, lower(product_line) AS line_key, comm_year, comm_month,
         SUM(COALESCE(sales_actual, 0)) AS sales_actual,
         SUM(COALESCE(tier1_amount, 0)) AS tier1,
         SUM(COALESCE(tier2_diff, 0)) AS diff
  FROM fact_history WHERE sales_rep IS NOT NULL AND product_line IS NOT NULL
  GROUP BY 1, 2, 3, 4
), t AS (
  SELECT rk, year, lk, threshold FROM (
    SELECT lower(sales_rep) AS rk, year, lower(product_line) AS lk, threshold,
           row_number() OVER (PARTITION BY lower(sales_rep), year, lower(product_line) ORDER BY row_no) AS rn
    FROM tier_thresholds) WHERE rn = 1
), c AS (
  SELECT m.*, t.threshold,
         row_number() OVER (PARTITION BY sales_rep, line_key, comm_year ORDER BY comm_month NULLS LAST) AS pos,
         SUM(sales_actual) OVER (PARTITION BY sales_rep, line_key, comm_year ORDER BY comm_month NULLS LAST) AS cum_sales,
         SUM(diff) OVER (PARTITION BY sales_rep, line_key, comm_year ORDER BY comm_month NULLS LAST) AS cum_diff
  FROM m LEFT JOIN t ON lower(m.sales_rep) = t.rk AND m.comm_year = t.year AND m.line_key = t.lk
), h AS (
  SELECT *, MIN(CASE WHEN cum_sales >= threshold THEN pos END)
              OVER (PARTITION BY sales_rep, line_key, comm_year) AS hit
  FROM c
), p AS (
  SELECT sales_rep, line_key, comm_year, comm_month, sales_actual, tier1, diff, threshold, pos, hit,
         tier1 + CASE WHEN hit IS NULL OR pos < hit THEN 0 WHEN pos = hit THEN cum_diff ELSE diff END AS payout,
         (hit IS NOT NULL AND pos >= hit) AS reached
  FROM h
)
, pairs AS (
  SELECT DISTINCT sales_rep, lower(product_line) AS line_key FROM fact_history
  WHERE sales_rep IS NOT NULL AND product_line IS NOT NULL
), spine AS (
  SELECT sales_rep, line_key, y AS year, m AS month FROM pairs, range(2024, 2026) a(y), range(1, 13) b(m)
), s AS (
  SELECT sales_rep, lower(product_line) AS line_key, rev_year AS year, rev_month AS month,
         SUM(COALESCE(sales_actual, 0)) AS sales, SUM(COALESCE(rev_actual, 0)) AS rev
  FROM fact_history WHERE sales_rep IS NOT NULL AND product_line IS NOT NULL GROUP BY 1, 2, 3, 4
), o AS (
  SELECT sales_rep, lower(product_line) AS line_key, year, month, SUM(COALESCE(objective, 0)) AS objective
  FROM rep_objectives GROUP BY 1, 2, 3, 4
)
SELECT sp.sales_rep, CAST(sp.year AS INTEGER) AS year, sp.line_key, CAST(sp.month AS INTEGER) AS month,
       CAST(COALESCE(s.sales, 0) AS DECIMAL(25,2)) AS sales_actual,
       CAST(COALESCE(o.objective, 0) AS DECIMAL(25,2)) AS objective,
       CAST(CASE WHEN COALESCE(o.objective, 0) > 0 THEN round(100 * COALESCE(s.sales, 0) / o.objective, 2) ELSE 0 END
            AS DECIMAL(12,2)) AS attainment,
       CAST(COALESCE(s.rev, 0) AS DECIMAL(25,2)) AS rev_actual,
       CAST(COALESCE(p.payout, 0) AS DECIMAL(25,2)) AS payout,
       CAST(COALESCE(s.rev, 0) - COALESCE(p.payout, 0) AS DECIMAL(25,2)) AS margin
FROM spine sp
LEFT JOIN s ON s.sales_rep = sp.sales_rep AND s.line_key = sp.line_key AND s.year = sp.year AND s.month = sp.month
LEFT JOIN p ON p.sales_rep = sp.sales_rep AND p.line_key = sp.line_key AND p.comm_year = sp.year AND p.comm_month = sp.month
LEFT JOIN o ON o.sales_rep = sp.sales_rep AND o.line_key = sp.line_key AND o.year = sp.year AND o.month = sp.month
