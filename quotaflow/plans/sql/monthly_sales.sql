SELECT lower(product_line) AS line_key, rev_year, rev_month,
       CAST(SUM(COALESCE(sales_actual, 0)) AS DECIMAL(25,2)) AS sales_actual,
       CAST(SUM(COALESCE(rev_actual, 0)) AS DECIMAL(25,2)) AS rev_actual,
       COUNT(*) AS rows
FROM fact_history WHERE product_line IS NOT NULL
GROUP BY 1, 2, 3
