WITH f AS (
  SELECT product_line, sales_rep, year, month, objective FROM (
    SELECT *, row_number() OVER (PARTITION BY product_line, sales_rep, year, month ORDER BY row_no) AS rn
    FROM rep_objectives) WHERE rn = 1
)
SELECT product_line, sales_rep, year,
  MAX(CASE WHEN month = 1 THEN objective END) AS m01, MAX(CASE WHEN month = 2 THEN objective END) AS m02,
  MAX(CASE WHEN month = 3 THEN objective END) AS m03, MAX(CASE WHEN month = 4 THEN objective END) AS m04,
  MAX(CASE WHEN month = 5 THEN objective END) AS m05, MAX(CASE WHEN month = 6 THEN objective END) AS m06,
  MAX(CASE WHEN month = 7 THEN objective END) AS m07, MAX(CASE WHEN month = 8 THEN objective END) AS m08,
  MAX(CASE WHEN month = 9 THEN objective END) AS m09, MAX(CASE WHEN month = 10 THEN objective END) AS m10,
  MAX(CASE WHEN month = 11 THEN objective END) AS m11, MAX(CASE WHEN month = 12 THEN objective END) AS m12,
  CAST(COALESCE(SUM(CASE WHEN month BETWEEN 1 AND 12 THEN objective END), 0) AS DECIMAL(25,2)) AS total
FROM f GROUP BY 1, 2, 3
