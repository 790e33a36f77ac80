-- To-date sums up to and including March 2021 in calendar order.
SELECT client_id, subprogram_id, CAST(sum(total_cards) AS BIGINT) AS cards_to_date,
       CAST(sum(total_load) AS DECIMAL(19, 4)) AS load_to_date, CAST(sum(breakage) AS DECIMAL(19, 4)) AS breakage_to_date
FROM monthly_totals
WHERE (month_year % 10000) * 12 + month_year // 10000 - 1 <= 2021 * 12 + 3 - 1
GROUP BY client_id, subprogram_id
