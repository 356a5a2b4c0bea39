WITH f AS (
  SELECT u.file_id, u.source, u.uploaded_at,
         list(g.row_no ORDER BY g.row_no) AS nos, list(g.cells ORDER BY g.row_no) AS body, COUNT(*) AS rows
  FROM (SELECT DISTINCT file_id, source, uploaded_at FROM statement_uploads) u
  JOIN statement_grid g USING (file_id)
  GROUP BY 1, 2, 3
), pairs AS (
  SELECT a.file_id, a.source, b.file_id AS first_file_id, a.rows,
         row_number() OVER (PARTITION BY a.file_id ORDER BY b.uploaded_at, b.file_id) AS rn
  FROM f a JOIN f b ON a.source = b.source AND a.rows = b.rows AND a.nos = b.nos AND a.body = b.body
   AND (b.uploaded_at < a.uploaded_at OR (b.uploaded_at = a.uploaded_at AND b.file_id < a.file_id))
)
SELECT file_id, source, first_file_id, rows FROM pairs WHERE rn = 1
