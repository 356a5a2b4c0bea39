SELECT row_no AS sheet_row, col AS "column", 'blank' AS rule, 'error' AS severity FROM (
  SELECT row_no, 'source' AS col FROM rep_territory WHERE source IS NULL OR trim(source, ' ') = ''
  UNION ALL SELECT row_no, 'customer_field' FROM rep_territory WHERE customer_field IS NULL OR trim(customer_field, ' ') = ''
  UNION ALL SELECT row_no, 'field_value' FROM rep_territory WHERE field_value IS NULL OR trim(field_value, ' ') = ''
  UNION ALL SELECT row_no, 'sales_rep' FROM rep_territory WHERE sales_rep IS NULL OR trim(sales_rep, ' ') = ''
  UNION ALL SELECT row_no, 'valid_from' FROM rep_territory WHERE valid_from IS NULL)
UNION ALL
SELECT row_no, 'sales_rep', 'unknown_rep', 'error' FROM rep_territory t
WHERE trim(sales_rep, ' ') <> '' AND NOT EXISTS (SELECT 1 FROM rep_rates r WHERE r.sales_rep = trim(t.sales_rep, ' '))
