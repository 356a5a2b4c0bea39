SELECT row_no, sales_rep, rep_category, tier1_rate, tier2_rate
FROM (SELECT *, row_number() OVER (PARTITION BY sales_rep ORDER BY row_no) AS rn FROM rep_rates)
WHERE rn = 1
