WITH o AS (
  SELECT lower(product_line) AS line_key, sales_rep, year, month, SUM(COALESCE(objective, 0)) AS objective
  FROM rep_objectives GROUP BY 1, 2, 3, 4
), a AS (
  SELECT sales_rep, lower(product_line) AS line_key, rev_year AS year, rev_month AS month,
         SUM(COALESCE(sales_actual, 0)) AS actual
  FROM fact_history GROUP BY 1, 2, 3, 4
)
SELECT o.sales_rep, o.line_key, o.year, o.month,
       CAST(COALESCE(a.actual, 0) AS DECIMAL(25,2)) AS actual,
       CAST(o.objective AS DECIMAL(25,2)) AS objective,
       CAST(CASE WHEN o.objective > 0 THEN round(100 * COALESCE(a.actual, 0) / o.objective, 2) ELSE 0 END
            AS DECIMAL(12,2)) AS attainment
FROM o LEFT JOIN a ON o.sales_rep = a.sales_rep AND o.line_key = a.line_key AND o.year = a.year
                  AND o.month = a.month
