SELECT DISTINCT rev_date, CAST(year(rev_date) AS INTEGER) AS year, CAST(month(rev_date) AS INTEGER) AS month,
       strftime(rev_date, '%Y-%m') AS period, CAST(date_trunc('month', rev_date) AS DATE) AS month_start,
       strftime(rev_date, '%B') AS month_name
FROM fact_history WHERE rev_date IS NOT NULL
