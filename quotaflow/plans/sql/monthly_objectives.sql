SELECT lower(product_line) AS line_key, sales_rep, year, month,
       CAST(SUM(COALESCE(objective, 0)) AS DECIMAL(25,2)) AS objective
FROM rep_objectives GROUP BY 1, 2, 3, 4
