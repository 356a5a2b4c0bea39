WITH m AS (
  SELECT sales_rep, lower(product_line) AS line_key, comm_year, comm_month,
         SUM(COALESCE(sales_actual, 0)) AS sales, SUM(COALESCE(tier1_amount, 0)) AS tier1,
         SUM(COALESCE(tier2_diff, 0)) AS diff
  FROM fact_history WHERE sales_rep IS NOT NULL AND product_line IS NOT NULL GROUP BY 1, 2, 3, 4
), lbl AS (
  SELECT sales_rep, lower(product_line) AS line_key, comm_year, MAX(product_line) AS raw
  FROM fact_history WHERE sales_rep IS NOT NULL AND product_line IS NOT NULL GROUP BY 1, 2, 3
), t AS (
  SELECT rk, year, lk, threshold FROM (
    SELECT lower(sales_rep) AS rk, year, lower(product_line) AS lk, threshold,
           row_number() OVER (PARTITION BY lower(sales_rep), year, lower(product_line) ORDER BY row_no) AS rn
    FROM tier_thresholds) WHERE rn = 1
), c AS (
  SELECT m.*, t.threshold,
    row_number() OVER (PARTITION BY sales_rep, line_key, comm_year ORDER BY comm_month NULLS LAST) AS pos,
    SUM(sales) OVER (PARTITION BY sales_rep, line_key, comm_year ORDER BY comm_month NULLS LAST) AS cum,
    SUM(diff) OVER (PARTITION BY sales_rep, line_key, comm_year ORDER BY comm_month NULLS LAST) AS cum_diff
  FROM m LEFT JOIN t ON lower(m.sales_rep) = t.rk AND m.comm_year = t.year AND m.line_key = t.lk
), h AS (
  SELECT *, MIN(CASE WHEN cum >= threshold THEN pos END)
              OVER (PARTITION BY sales_rep, line_key, comm_year) AS hit FROM c
), p AS (
  SELECT h.comm_year, h.comm_month,
    CASE lower(lbl.raw)
      WHEN 'logiquip' THEN 'Logiquip' WHEN 'cygnus' THEN 'Cygnus' WHEN 'summit medical' THEN 'Summit Medical'
      WHEN 'inspektor' THEN 'InspeKtor' WHEN 'sunoptic' THEN 'Sunoptic' WHEN 'ternio' THEN 'Ternio'
      WHEN 'novo' THEN 'Novo' WHEN 'chemence' THEN 'Chemence' WHEN 'miscellaneous' THEN 'Miscellaneous'
      WHEN 'streamlite' THEN 'Streamlite' WHEN 'surgical instruments' THEN 'Surgical Instruments'
      WHEN 'services' THEN 'Services' WHEN 'mastel surgical' THEN 'Mastel Surgical'
      WHEN 'pure processing' THEN 'Pure Processing' ELSE lbl.raw END AS product_line,
    tier1 + CASE WHEN hit IS NULL OR pos < hit THEN 0 WHEN pos = hit THEN cum_diff ELSE diff END AS payout
  FROM h JOIN lbl ON h.sales_rep = lbl.sales_rep AND h.line_key = lbl.line_key
    AND h.comm_year IS NOT DISTINCT FROM lbl.comm_year
), body AS (
  SELECT comm_year, product_line,
    CAST(COALESCE(SUM(CASE WHEN comm_month = 1 THEN payout END), 0) AS DECIMAL(25,2)) AS m01,
    CAST(COALESCE(SUM(CASE WHEN comm_month = 2 THEN payout END), 0) AS DECIMAL(25,2)) AS m02,
    CAST(COALESCE(SUM(CASE WHEN comm_month = 3 THEN payout END), 0) AS DECIMAL(25,2)) AS m03,
    CAST(COALESCE(SUM(CASE WHEN comm_month = 4 THEN payout END), 0) AS DECIMAL(25,2)) AS m04,
    CAST(COALESCE(SUM(CASE WHEN comm_month = 5 THEN payout END), 0) AS DECIMAL(25,2)) AS m05,
    CAST(COALESCE(SUM(CASE WHEN comm_month = 6 THEN payout END), 0) AS DECIMAL(25,2)) AS m06,
    CAST(COALESCE(SUM(CASE WHEN comm_month = 7 THEN payout END), 0) AS DECIMAL(25,2)) AS m07,
    CAST(COALESCE(SUM(CASE WHEN comm_month = 8 THEN payout END), 0) AS DECIMAL(25,2)) AS m08,
    CAST(COALESCE(SUM(CASE WHEN comm_month = 9 THEN payout END), 0) AS DECIMAL(25,2)) AS m09,
    CAST(COALESCE(SUM(CASE WHEN comm_month = 10 THEN payout END), 0) AS DECIMAL(25,2)) AS m10,
    CAST(COALESCE(SUM(CASE WHEN comm_month = 11 THEN payout END), 0) AS DECIMAL(25,2)) AS m11,
    CAST(COALESCE(SUM(CASE WHEN comm_month = 12 THEN payout END), 0) AS DECIMAL(25,2)) AS m12
  FROM p GROUP BY 1, 2
), body2 AS (
  SELECT *, CAST(m01+m02+m03+m04+m05+m06+m07+m08+m09+m10+m11+m12 AS DECIMAL(25,2)) AS total FROM body
)
SELECT * FROM body2
UNION ALL
SELECT comm_year, 'Sub-total', SUM(m01), SUM(m02), SUM(m03), SUM(m04), SUM(m05), SUM(m06), SUM(m07),
       SUM(m08), SUM(m09), SUM(m10), SUM(m11), SUM(m12), SUM(total)
FROM body2 GROUP BY 1
