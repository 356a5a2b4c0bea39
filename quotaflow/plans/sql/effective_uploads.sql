WITH u AS (
  SELECT upload_id, source, comm_year, comm_month, MAX(uploaded_at) AS uploaded_at, COUNT(*) AS files
  FROM statement_uploads GROUP BY 1, 2, 3, 4
), r AS (
  SELECT *, row_number() OVER (PARTITION BY source, comm_year, comm_month
                               ORDER BY uploaded_at DESC, upload_id DESC) AS rn,
         COUNT(*) OVER (PARTITION BY source, comm_year, comm_month) AS n
  FROM u
)
SELECT source, comm_year, comm_month, upload_id, uploaded_at, files, n - 1 AS superseded FROM r WHERE rn = 1
