-- Month keys of the monthly totals decoded and ranked in calendar order.
SELECT month_year, CAST(month_year % 10000 AS INTEGER) AS year, CAST(month_year // 10000 AS INTEGER) AS month,
       make_date(month_year % 10000, month_year // 10000, 1) AS month_start, CAST(count(*) AS BIGINT) AS rows,
       CAST(dense_rank() OVER (ORDER BY month_year % 10000, month_year // 10000) AS INTEGER) AS calendar_rank
FROM monthly_totals
GROUP BY month_year
