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
, lines AS (
  SELECT DISTINCT lower(product_line) AS line_key FROM fact_history WHERE product_line IS NOT NULL
), spine AS (
  SELECT line_key, y AS year, m AS month FROM lines, range(2024, 2026) a(y), range(1, 13) b(m)
), s AS (
  SELECT lower(product_line) AS line_key, rev_year AS year, rev_month AS month,
         SUM(COALESCE(sales_actual, 0)) AS sales, SUM(COALESCE(rev_actual, 0)) AS rev
  FROM fact_history WHERE product_line IS NOT NULL GROUP BY 1, 2, 3
), pay AS (
  SELECT line_key, comm_year AS year, comm_month AS month, SUM(payout) AS payout FROM p GROUP BY 1, 2, 3
), o AS (
  SELECT lower(product_line) AS line_key, year, month, SUM(COALESCE(objective, 0)) AS objective
  FROM rep_objectives GROUP BY 1, 2, 3
), summary AS (
SELECT CAST(sp.year AS INTEGER) AS year, sp.line_key, CAST(sp.month AS INTEGER) AS month,
       CAST(COALESCE(s.sales, 0) AS DECIMAL(25,2)) AS sales_actual,
       CAST(COALESCE(o.objective, 0) AS DECIMAL(25,2)) AS objective,
       CAST(CASE WHEN COALESCE(o.objective, 0) > 0 THEN round(100 * COALESCE(s.sales, 0) / o.objective, 2) ELSE 0 END
            AS DECIMAL(12,2)) AS attainment,
       CAST(COALESCE(s.rev, 0) AS DECIMAL(25,2)) AS rev_actual,
       CAST(COALESCE(pay.payout, 0) AS DECIMAL(25,2)) AS payout,
       CAST(COALESCE(s.rev, 0) - COALESCE(pay.payout, 0) AS DECIMAL(25,2)) AS margin
FROM spine sp
LEFT JOIN s ON s.line_key = sp.line_key AND s.year = sp.year AND s.month = sp.month
LEFT JOIN pay ON pay.line_key = sp.line_key AND pay.year = sp.year AND pay.month = sp.month
LEFT JOIN o ON o.line_key = sp.line_key AND o.year = sp.year AND o.month = sp.month)
, stacked AS (
  SELECT year, line_key, month, 'Sales Actual' AS metric, CAST(sales_actual AS DECIMAL(25,2)) AS value FROM summary
  UNION ALL SELECT year, line_key, month, 'Sales Objective' AS metric, CAST(objective AS DECIMAL(25,2)) AS value FROM summary
  UNION ALL SELECT year, line_key, month, '% to Objective' AS metric, CAST(attainment AS DECIMAL(25,2)) AS value FROM summary
  UNION ALL SELECT year, line_key, month, 'Revenue Actual' AS metric, CAST(rev_actual AS DECIMAL(25,2)) AS value FROM summary
  UNION ALL SELECT year, line_key, month, 'Commission Payout' AS metric, CAST(payout AS DECIMAL(25,2)) AS value FROM summary
  UNION ALL SELECT year, line_key, month, 'Agency Margin' AS metric, CAST(margin AS DECIMAL(25,2)) AS value FROM summary
)
SELECT year, line_key, metric,
  MAX(CASE WHEN month = 1 THEN value END) AS m01, MAX(CASE WHEN month = 2 THEN value END) AS m02, MAX(CASE WHEN month = 3 THEN value END) AS m03, MAX(CASE WHEN month = 4 THEN value END) AS m04, MAX(CASE WHEN month = 5 THEN value END) AS m05, MAX(CASE WHEN month = 6 THEN value END) AS m06, MAX(CASE WHEN month = 7 THEN value END) AS m07, MAX(CASE WHEN month = 8 THEN value END) AS m08, MAX(CASE WHEN month = 9 THEN value END) AS m09, MAX(CASE WHEN month = 10 THEN value END) AS m10, MAX(CASE WHEN month = 11 THEN value END) AS m11, MAX(CASE WHEN month = 12 THEN value END) AS m12,
  CASE WHEN metric = 'Sales Actual' THEN CAST(SUM(greatest(value, 0)) AS DECIMAL(25,2)) END AS chart_sales
FROM stacked GROUP BY 1, 2, 3
