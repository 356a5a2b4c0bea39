SELECT DISTINCT 'rep' AS dimension, sales_rep AS value FROM fact_history WHERE sales_rep IS NOT NULL
UNION
SELECT DISTINCT 'year', CAST(comm_year AS VARCHAR) FROM fact_history WHERE comm_year IS NOT NULL
UNION
SELECT DISTINCT 'line', product_line FROM fact_history WHERE product_line IS NOT NULL
