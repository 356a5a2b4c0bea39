WITH f AS (
  SELECT product_line, sales_rep, year, month, objective FROM (
    SELECT *, row_number() OVER (PARTITION BY product_line, sales_rep, year, month ORDER BY row_no) AS rn
    FROM rep_objectives) WHERE rn = 1
), p AS (
  SELECT year, product_line, sales_rep,
  MAX(CASE WHEN month = 1 THEN objective END) AS m01,
  MAX(CASE WHEN month = 2 THEN objective END) AS m02,
  MAX(CASE WHEN month = 3 THEN objective END) AS m03,
  MAX(CASE WHEN month = 4 THEN objective END) AS m04,
  MAX(CASE WHEN month = 5 THEN objective END) AS m05,
  MAX(CASE WHEN month = 6 THEN objective END) AS m06,
  MAX(CASE WHEN month = 7 THEN objective END) AS m07,
  MAX(CASE WHEN month = 8 THEN objective END) AS m08,
  MAX(CASE WHEN month = 9 THEN objective END) AS m09,
  MAX(CASE WHEN month = 10 THEN objective END) AS m10,
  MAX(CASE WHEN month = 11 THEN objective END) AS m11,
  MAX(CASE WHEN month = 12 THEN objective END) AS m12,
  CAST(COALESCE(SUM(CASE WHEN month BETWEEN 1 AND 12 THEN objective END), 0) AS DECIMAL(25,2)) AS total
  FROM f GROUP BY 1, 2, 3
), t AS (
  SELECT product_line, sales_rep, year, threshold FROM (
    SELECT *, row_number() OVER (PARTITION BY product_line, sales_rep, year ORDER BY row_no) AS rn
    FROM tier_thresholds) WHERE rn = 1
)
SELECT p.year, p.product_line, p.sales_rep, t.threshold,
  CAST(p.m01 AS DECIMAL(25,2)) AS m01, CAST(p.m02 AS DECIMAL(25,2)) AS m02, CAST(p.m03 AS DECIMAL(25,2)) AS m03, CAST(p.m04 AS DECIMAL(25,2)) AS m04, CAST(p.m05 AS DECIMAL(25,2)) AS m05, CAST(p.m06 AS DECIMAL(25,2)) AS m06, CAST(p.m07 AS DECIMAL(25,2)) AS m07, CAST(p.m08 AS DECIMAL(25,2)) AS m08, CAST(p.m09 AS DECIMAL(25,2)) AS m09, CAST(p.m10 AS DECIMAL(25,2)) AS m10, CAST(p.m11 AS DECIMAL(25,2)) AS m11, CAST(p.m12 AS DECIMAL(25,2)) AS m12, p.total
FROM p LEFT JOIN t ON p.product_line = t.product_line AND p.sales_rep = t.sales_rep AND p.year = t.year
UNION ALL
SELECT year, product_line, 'Subtotal', NULL,
  CAST(COALESCE(SUM(m01), 0) AS DECIMAL(25,2)), CAST(COALESCE(SUM(m02), 0) AS DECIMAL(25,2)), CAST(COALESCE(SUM(m03), 0) AS DECIMAL(25,2)), CAST(COALESCE(SUM(m04), 0) AS DECIMAL(25,2)), CAST(COALESCE(SUM(m05), 0) AS DECIMAL(25,2)), CAST(COALESCE(SUM(m06), 0) AS DECIMAL(25,2)), CAST(COALESCE(SUM(m07), 0) AS DECIMAL(25,2)), CAST(COALESCE(SUM(m08), 0) AS DECIMAL(25,2)), CAST(COALESCE(SUM(m09), 0) AS DECIMAL(25,2)), CAST(COALESCE(SUM(m10), 0) AS DECIMAL(25,2)), CAST(COALESCE(SUM(m11), 0) AS DECIMAL(25,2)), CAST(COALESCE(SUM(m12), 0) AS DECIMAL(25,2)),
  CAST(SUM(total) AS DECIMAL(25,2))
FROM p GROUP BY 1, 2
