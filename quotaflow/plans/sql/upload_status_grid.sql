SELECT product_line, COALESCE(january, false) AS january, COALESCE(february, false) AS february,
  COALESCE(march, false) AS march, COALESCE(april, false) AS april, COALESCE(may, false) AS may,
  COALESCE(june, false) AS june, COALESCE(july, false) AS july, COALESCE(august, false) AS august,
  COALESCE(september, false) AS september, COALESCE(october, false) AS october,
  COALESCE(november, false) AS november, COALESCE(december, false) AS december
FROM line_status
