SELECT k AS field_value, trim(sales_rep, ' ') AS sales_rep FROM (
  SELECT trim(field_value, ' ') AS k, sales_rep,
         row_number() OVER (PARTITION BY trim(field_value, ' ') ORDER BY row_no) AS rn
  FROM rep_territory WHERE field_value IS NOT NULL) WHERE rn = 1
