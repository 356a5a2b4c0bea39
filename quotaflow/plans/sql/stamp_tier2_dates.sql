WITH t AS (
  SELECT rk, year, lk, threshold FROM (
    SELECT lower(sales_rep) AS rk, year, lower(product_line) AS lk, threshold,
           row_number() OVER (PARTITION BY lower(sales_rep), year, lower(product_line) ORDER BY row_no) AS rn
    FROM tier_thresholds) WHERE rn = 1
), f AS (
  SELECT f.*, lower(f.product_line) AS line_key, t.threshold,
         SUM(COALESCE(sales_actual, 0)) OVER (
           PARTITION BY f.sales_rep, lower(f.product_line), f.comm_year
           ORDER BY comm_month, file_id, row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM fact_history f
  LEFT JOIN t ON lower(f.sales_rep) = t.rk AND f.comm_year = t.year AND lower(f.product_line) = t.lk
), h AS (
  SELECT *, MIN(CASE WHEN run >= threshold THEN comm_month END)
              OVER (PARTITION BY sales_rep, line_key, comm_year) AS hit
  FROM f
)
SELECT file_id, row_no, data_source,
       CASE WHEN sales_rep IS NOT NULL AND line_key IS NOT NULL AND comm_month >= hit
            THEN printf('%04d-%02d', comm_year, hit) END AS tier2_date
FROM h
