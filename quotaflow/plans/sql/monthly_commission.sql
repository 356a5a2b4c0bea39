SELECT sales_rep, lower(product_line) AS line_key, comm_year, comm_month,
       CAST(SUM(COALESCE(sales_actual, 0)) AS DECIMAL(25,2)) AS sales_actual,
       CAST(SUM(COALESCE(tier1_amount, 0)) AS DECIMAL(25,2)) AS tier1_amount,
       CAST(SUM(COALESCE(tier2_diff, 0)) AS DECIMAL(25,2)) AS tier2_diff,
       MAX(tier2_date) AS tier2_date
FROM fact_history
WHERE sales_rep IS NOT NULL AND product_line IS NOT NULL
GROUP BY 1, 2, 3, 4
