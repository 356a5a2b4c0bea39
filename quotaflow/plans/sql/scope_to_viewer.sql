WITH v AS (
  SELECT sales_rep AS viewer, MAX(CASE WHEN permission = 'admin' THEN 1 ELSE 0 END) AS a,
         MAX(CASE WHEN permission = 'user' THEN 1 ELSE 0 END) AS u
  FROM rep_access GROUP BY 1
)
SELECT v.viewer, f.file_id, f.row_no, f.sales_rep, f.sales_actual FROM v JOIN fact_history f ON v.a = 1
UNION ALL
SELECT v.viewer, f.file_id, f.row_no, f.sales_rep, f.sales_actual
FROM v JOIN fact_history f ON v.a = 0 AND v.u = 1 AND f.sales_rep = v.viewer
