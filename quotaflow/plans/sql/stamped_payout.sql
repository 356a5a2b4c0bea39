SELECT sales_rep, lower(product_line) AS line_key, comm_year,
       CAST(SUM(COALESCE(tier1_amount, 0))
            + COALESCE(SUM(CASE WHEN tier2_date IS NOT NULL
                                 AND printf('%04d-%02d', comm_year, comm_month) >= tier2_date
                                THEN COALESCE(tier2_diff, 0) END), 0) AS DECIMAL(25,2)) AS payout
FROM fact_history WHERE sales_rep IS NOT NULL
GROUP BY 1, 2, 3
