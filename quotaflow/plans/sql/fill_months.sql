WITH m AS (
  SELECT sales_rep, lower(product_line) AS line_key, comm_year, comm_month,
         SUM(COALESCE(sales_actual, 0)) AS s, SUM(COALESCE(tier1_amount, 0)) AS t1,
         SUM(COALESCE(tier2_diff, 0)) AS d
  FROM fact_history WHERE sales_rep IS NOT NULL AND product_line IS NOT NULL GROUP BY 1, 2, 3, 4
), g AS (SELECT DISTINCT sales_rep, line_key, comm_year FROM m),
sp AS (SELECT g.*, x AS comm_month FROM g, range(1, 13) t(x))
SELECT sp.sales_rep, sp.line_key, sp.comm_year, CAST(sp.comm_month AS INTEGER) AS comm_month,
       CAST(COALESCE(m.s, 0) AS DECIMAL(25,2)) AS sales_actual,
       CAST(COALESCE(m.t1, 0) AS DECIMAL(25,2)) AS tier1_amount,
       CAST(COALESCE(m.d, 0) AS DECIMAL(25,2)) AS tier2_diff
FROM sp LEFT JOIN m ON sp.sales_rep = m.sales_rep AND sp.line_key = m.line_key
  AND sp.comm_year IS NOT DISTINCT FROM m.comm_year AND sp.comm_month = m.comm_month
