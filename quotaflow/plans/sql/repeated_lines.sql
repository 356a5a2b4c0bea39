SELECT a.file_id, a.row_no
FROM statement_grid a JOIN statement_grid b ON a.file_id = b.file_id AND b.row_no = a.row_no - 1
WHERE a.cells IS NOT DISTINCT FROM b.cells
  AND len(list_filter(a.cells, lambda x: x IS NOT NULL AND trim(x, ' ') <> '')) > 0
