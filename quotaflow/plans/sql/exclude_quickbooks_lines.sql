WITH f AS (SELECT DISTINCT file_id FROM statement_uploads WHERE source = 'quickbooks'),
h AS (
  SELECT g.file_id, list_transform(g.cells, lambda x: trim(x)) AS header
  FROM statement_grid g JOIN f USING (file_id) WHERE g.row_no = 4
),
r AS (
  SELECT g.file_id, g.row_no, g.cells, h.header
  FROM statement_grid g JOIN f USING (file_id) LEFT JOIN h USING (file_id)
  WHERE g.row_no > 4
    AND NOT COALESCE(list_bool_and(list_transform(g.cells, lambda x: x IS NULL OR trim(x, ' ') = '')), true)
),
c AS (
  SELECT file_id, row_no,
    CASE WHEN COALESCE(list_position(header, 'Line order'), 0) > 0 THEN cells[list_position(header, 'Line order')] END AS line_order,
    CASE WHEN COALESCE(list_position(header, 'Quantity'), 0) > 0 THEN cells[list_position(header, 'Quantity')] END AS quantity,
    CASE WHEN COALESCE(list_position(header, 'Company name'), 0) > 0 THEN cells[list_position(header, 'Company name')] END AS company,
    CASE WHEN COALESCE(list_position(header, 'Purchase description'), 0) > 0 THEN cells[list_position(header, 'Purchase description')] END AS descr,
    CASE WHEN COALESCE(list_position(header, 'Date'), 0) > 0 THEN trim(cells[list_position(header, 'Date')]) END AS d
  FROM r
)
SELECT file_id, row_no,
  CASE WHEN COALESCE(trim(line_order) = '0', false) THEN 'line_order_0'
       WHEN quantity IS NULL OR trim(quantity, ' ') = '' THEN 'no_quantity'
       WHEN COALESCE(company = 'HHS Transfers Customer', false) THEN 'intercompany'
       WHEN COALESCE(contains(lower(descr), 'shipping'), false) THEN 'shipping'
       WHEN NOT COALESCE(regexp_full_match(d, '\d{1,2}/\d{1,2}/\d{4}')
                         AND try_strptime(d, '%m/%d/%Y') IS NOT NULL, false) THEN 'bad_date'
       ELSE 'kept' END AS reason
FROM c
