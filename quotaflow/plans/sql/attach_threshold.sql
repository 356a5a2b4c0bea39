WITH g AS (
  SELECT DISTINCT sales_rep, lower(product_line) AS line_key, comm_year
  FROM fact_history WHERE sales_rep IS NOT NULL AND product_line IS NOT NULL
), t AS (
  SELECT rk, year, lk, threshold, row_no AS threshold_row_no FROM (
    SELECT lower(sales_rep) AS rk, year, lower(product_line) AS lk, threshold, row_no,
           row_number() OVER (PARTITION BY lower(sales_rep), year, lower(product_line) ORDER BY row_no) AS rn
    FROM tier_thresholds) WHERE rn = 1
)
SELECT g.sales_rep, g.line_key, g.comm_year, t.threshold, t.threshold_row_no
FROM g LEFT JOIN t ON lower(g.sales_rep) = t.rk AND g.comm_year = t.year AND g.line_key = t.lk
