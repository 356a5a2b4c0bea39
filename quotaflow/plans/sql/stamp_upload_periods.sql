WITH u AS (
  SELECT DISTINCT file_id, source, comm_year, comm_month, rev_year, rev_month FROM statement_uploads
), h AS (
  SELECT * FROM (VALUES ('cygnus', 3), ('logiquip', 1), ('quickbooks', 4), ('inspektor', 0), ('sunoptic', 0),
                        ('novo', 2), ('chemence', 3), ('summit_sheet', 0), ('ternio', 4), ('summit_grid', -1)) v(source, header_row)
)
SELECT g.file_id, g.row_no, u.source, u.comm_year, u.comm_month,
       CASE WHEN u.rev_year IS NOT NULL AND u.rev_month IS NOT NULL THEN u.rev_year END AS rev_year,
       CASE WHEN u.rev_year IS NOT NULL AND u.rev_month IS NOT NULL THEN u.rev_month END AS rev_month
FROM statement_grid g JOIN u USING (file_id) JOIN h USING (source)
WHERE g.row_no > h.header_row
