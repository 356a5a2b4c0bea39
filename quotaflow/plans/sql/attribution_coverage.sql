WITH f AS (
  SELECT f.*, (f.sales_rep IS NULL OR trim(f.sales_rep) = ''
               OR NOT EXISTS (SELECT 1 FROM rep_rates r WHERE r.sales_rep = f.sales_rep)) AS un
  FROM fact_history f
), g AS (
  SELECT data_source, comm_year, comm_month,
         CAST(SUM(COALESCE(sales_actual, 0)) AS DECIMAL(25,2)) AS total_sales,
         CAST(COALESCE(SUM(CASE WHEN un THEN COALESCE(sales_actual, 0) END), 0) AS DECIMAL(25,2)) AS unattributed_sales
  FROM f GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN total_sales <> 0 THEN CAST(unattributed_sales AS DOUBLE) / CAST(total_sales AS DOUBLE) END AS share
FROM g
