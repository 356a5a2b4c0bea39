SELECT service_line, product_line FROM (
  SELECT *, row_number() OVER (PARTITION BY service_line ORDER BY row_no DESC) AS rn FROM service_lines)
WHERE rn = 1
