WITH t AS (
  SELECT source, trim(field_value, ' ') AS k, trim(sales_rep, ' ') AS rep, row_no, valid_from, valid_until
  FROM rep_territory
), b AS (
  SELECT DISTINCT source, k, d FROM (
    SELECT source, k, valid_from AS d FROM t UNION ALL SELECT source, k, valid_until FROM t WHERE valid_until IS NOT NULL)
  WHERE d IS NOT NULL
), seg AS (
  SELECT source, k, d AS s, lead(d) OVER (PARTITION BY source, k ORDER BY d) AS e FROM b
)
SELECT seg.source, seg.k AS field_value, seg.s AS segment_from, seg.e AS segment_until,
       COUNT(*) AS rows, COUNT(DISTINCT t.rep) AS reps, MIN(t.row_no) AS winning_row_no
FROM seg JOIN t ON seg.source = t.source AND seg.k = t.k AND t.valid_from <= seg.s
                AND (t.valid_until IS NULL OR seg.s < t.valid_until)
GROUP BY 1, 2, 3, 4 HAVING COUNT(*) > 1
