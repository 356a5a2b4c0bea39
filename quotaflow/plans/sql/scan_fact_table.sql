SELECT file_id, row_no, data_source, product_line, sales_rep, comm_year, comm_month, sales_actual,
       tier1_amount, tier2_diff
FROM fact_history
