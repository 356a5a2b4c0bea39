WITH n AS (
  SELECT product_line FROM fact_history UNION SELECT product_line FROM tier_thresholds
  UNION SELECT product_line FROM rep_objectives
), l AS (
  SELECT product_line, CASE lower(product_line)
      WHEN 'logiquip' THEN 'Logiquip' WHEN 'cygnus' THEN 'Cygnus' WHEN 'summit medical' THEN 'Summit Medical'
      WHEN 'inspektor' THEN 'InspeKtor' WHEN 'sunoptic' THEN 'Sunoptic' WHEN 'ternio' THEN 'Ternio'
      WHEN 'novo' THEN 'Novo' WHEN 'chemence' THEN 'Chemence' WHEN 'miscellaneous' THEN 'Miscellaneous'
      WHEN 'streamlite' THEN 'Streamlite' WHEN 'surgical instruments' THEN 'Surgical Instruments'
      WHEN 'services' THEN 'Services' WHEN 'mastel surgical' THEN 'Mastel Surgical'
      WHEN 'pure processing' THEN 'Pure Processing' ELSE product_line END AS label
  FROM n WHERE product_line IS NOT NULL
)
SELECT product_line, label,
       array_to_string(list_transform(string_split(label, ' '),
         lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ') AS title
FROM l
