WITH keys AS (
  SELECT DISTINCT source, trim(field_value, ' ') AS k FROM rep_territory
), days AS (
  SELECT CAST(d AS DATE) AS probe_date
  FROM (SELECT make_date(y, m, dd) AS d FROM range(2024, 2027) a(y), range(1, 13) b(m), (VALUES (1), (15)) c(dd))
  WHERE d < DATE '2026-07-01'
), probes AS (SELECT * FROM keys, days), m AS (
  SELECT p.source, p.k, p.probe_date, t.row_no, trim(t.sales_rep, ' ') AS rep
  FROM probes p JOIN rep_territory t ON t.source = p.source AND trim(t.field_value, ' ') = p.k
   AND t.valid_from <= p.probe_date AND (t.valid_until IS NULL OR p.probe_date < t.valid_until)
), w AS (
  SELECT source, k, probe_date, rep, row_no FROM (
    SELECT *, row_number() OVER (PARTITION BY source, k, probe_date ORDER BY row_no) AS rn FROM m) WHERE rn = 1
)
SELECT p.source, p.k AS field_value, p.probe_date, w.rep AS sales_rep, w.row_no AS territory_row_no
FROM probes p LEFT JOIN w ON p.source = w.source AND p.k = w.k AND p.probe_date = w.probe_date
