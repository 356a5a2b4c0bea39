WITH r AS (
  SELECT sales_rep, tier1_rate AS r1, tier2_rate AS r2 FROM (
    SELECT *, row_number() OVER (PARTITION BY sales_rep ORDER BY row_no) AS rn FROM rep_rates) WHERE rn = 1
)
SELECT f.file_id, f.row_no, f.sales_rep, f.rev_actual,
       CAST(round(f.rev_actual * r.r1, 2) AS DECIMAL(15,2)) AS tier1_amount,
       CAST(round(f.rev_actual * r.r2 - f.rev_actual * r.r1, 2) AS DECIMAL(15,2)) AS tier2_diff
FROM fact_history f LEFT JOIN r ON f.sales_rep = r.sales_rep
