SELECT file_id, row_no,
  sha256(COALESCE(data_source, '') || COALESCE(product_line, '') || COALESCE(sales_rep, '')
         || COALESCE(strftime(rev_date, '%Y-%m-%d'), '') || COALESCE(CAST(sales_actual AS VARCHAR), '')
         || COALESCE(CAST(rev_actual AS VARCHAR), '') || COALESCE(CAST(comm_year AS VARCHAR), '')
         || COALESCE(CAST(comm_month AS VARCHAR), '')) AS hash
FROM fact_history
