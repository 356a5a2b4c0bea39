SELECT sales_rep, COUNT(*) AS rows
FROM fact_history f
WHERE sales_rep IS NOT NULL AND trim(sales_rep) <> ''
  AND NOT EXISTS (SELECT 1 FROM rep_rates r WHERE r.sales_rep = f.sales_rep)
GROUP BY 1
