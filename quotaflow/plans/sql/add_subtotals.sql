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
, d AS (
  SELECT comm_year, line_key, sales_rep, SUM(payout) AS payout FROM p GROUP BY 1, 2, 3
)
SELECT comm_year, line_key, sales_rep, 'detail' AS level, CAST(payout AS DECIMAL(25,2)) AS payout FROM d
UNION ALL
SELECT comm_year, line_key, NULL, 'line', CAST(SUM(payout) AS DECIMAL(25,2)) FROM d GROUP BY 1, 2
UNION ALL
SELECT comm_year, NULL, NULL, 'grand', CAST(SUM(payout) AS DECIMAL(25,2)) FROM d GROUP BY 1
