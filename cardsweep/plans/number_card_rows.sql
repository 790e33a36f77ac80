-- Sequence over all expired-card rows: calendar month, then row id.
SELECT row_id, month_year,
       CAST(row_number() OVER (ORDER BY month_year % 10000, month_year // 10000, row_id) AS BIGINT) AS seq
FROM card_expirations
