SELECT data_source, comm_year, comm_month,
  SUM(CASE WHEN (comm_year * 12 + comm_month) - (rev_year * 12 + rev_month) > 3 THEN 1 ELSE 0 END) AS late_rows,
  CAST(COALESCE(SUM(CASE WHEN (comm_year * 12 + comm_month) - (rev_year * 12 + rev_month) > 3
                    THEN COALESCE(sales_actual, 0) END), 0) AS DECIMAL(25,2)) AS late_sales,
  COUNT(*) AS all_rows
FROM fact_history GROUP BY 1, 2, 3
