WITH t AS (
  SELECT rk, year, lk, threshold FROM (
    SELECT lower(sales_rep) AS rk, year, lower(product_line) AS lk, threshold,
           row_number() OVER (PARTITION BY lower(sales_rep), year, lower(product_line) ORDER BY row_no) AS rn
    FROM tier_thresholds) WHERE rn = 1
), f AS (
  SELECT f.sales_rep, lower(f.product_line) AS line_key, f.comm_year, f.comm_month, f.sales_actual,
         t.threshold,
         SUM(COALESCE(sales_actual, 0)) OVER (
           PARTITION BY f.sales_rep, lower(f.product_line), f.comm_year
           ORDER BY comm_month, file_id, row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM fact_history f
  LEFT JOIN t ON lower(f.sales_rep) = t.rk AND f.comm_year = t.year AND lower(f.product_line) = t.lk
  WHERE f.sales_rep IS NOT NULL AND f.product_line IS NOT NULL
)
SELECT sales_rep, line_key, comm_year,
       CASE WHEN MIN(threshold) IS NULL THEN 'threshold missing'
            WHEN MIN(CASE WHEN run >= threshold THEN comm_month END) IS NOT NULL THEN 'reached'
            ELSE 'not reached' END AS status,
       MIN(CASE WHEN run >= threshold THEN comm_month END) AS reached_month,
       CAST(SUM(COALESCE(sales_actual, 0)) AS DECIMAL(25,2)) AS group_sales,
       MIN(threshold) AS threshold
FROM f GROUP BY 1, 2, 3
