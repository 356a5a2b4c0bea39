SELECT sales_rep, comm_year, lower(product_line) AS line_key, MAX(product_line) AS raw_label,
  CASE lower(MAX(product_line))
    WHEN 'logiquip' THEN 'Logiquip' WHEN 'cygnus' THEN 'Cygnus' WHEN 'summit medical' THEN 'Summit Medical'
    WHEN 'inspektor' THEN 'InspeKtor' WHEN 'sunoptic' THEN 'Sunoptic' WHEN 'ternio' THEN 'Ternio'
    WHEN 'novo' THEN 'Novo' WHEN 'chemence' THEN 'Chemence' WHEN 'miscellaneous' THEN 'Miscellaneous'
    WHEN 'streamlite' THEN 'Streamlite' WHEN 'surgical instruments' THEN 'Surgical Instruments'
    WHEN 'services' THEN 'Services' WHEN 'mastel surgical' THEN 'Mastel Surgical'
    WHEN 'pure processing' THEN 'Pure Processing' ELSE MAX(product_line) END AS label
FROM fact_history WHERE sales_rep IS NOT NULL AND product_line IS NOT NULL
GROUP BY 1, 2, 3
