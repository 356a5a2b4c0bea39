WITH u AS (SELECT DISTINCT file_id, source FROM statement_uploads),
g AS (
  SELECT g.file_id, g.row_no, u.source,
    COALESCE(list_bool_and(list_transform(g.cells, lambda x: x IS NULL OR trim(x, ' ') = '')), true) AS all_blank,
    COALESCE(list_bool_and(list_transform(g.cells[1:5], lambda x: x IS NULL OR trim(x, ' ') = '')), true) AS first5_blank,
    COALESCE(list_bool_and(list_transform(g.cells[1:15], lambda x: x IS NULL OR trim(x, ' ') = '')), true) AS first15_blank
  FROM statement_grid g LEFT JOIN u USING (file_id)
)
SELECT file_id, row_no FROM g
WHERE NOT all_blank
  AND NOT (source IS NOT DISTINCT FROM 'ternio' AND first5_blank)
  AND NOT (source IS NOT DISTINCT FROM 'sunoptic' AND row_no > 0 AND first15_blank)
