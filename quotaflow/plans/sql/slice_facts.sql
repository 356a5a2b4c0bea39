WITH top AS (
  SELECT sales_rep FROM fact_history WHERE sales_rep IS NOT NULL
  GROUP BY 1 ORDER BY COUNT(*) DESC, sales_rep LIMIT 1
), f AS (SELECT * FROM fact_history WHERE sales_rep = (SELECT sales_rep FROM top) AND lower(product_line) = 'cygnus')
SELECT 'revenue' AS calendar, file_id, row_no, sales_rep, product_line, sales_actual FROM f WHERE rev_year = 2025
UNION ALL
SELECT 'commission', file_id, row_no, sales_rep, product_line, sales_actual FROM f WHERE comm_year = 2025
