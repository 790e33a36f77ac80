-- To-date sums for March 2021, year and month compared separately.
SELECT client_id, subprogram_id, CAST(sum(total_cards) AS BIGINT) AS cards_to_date,
       CAST(sum(total_load) AS DECIMAL(19, 4)) AS load_to_date, CAST(sum(breakage) AS DECIMAL(19, 4)) AS breakage_to_date
FROM monthly_totals
WHERE month_year % 10000 <= 2021 AND month_year // 10000 <= 3
GROUP BY client_id, subprogram_id
