-- Per client and expiry month: rows, rows whose proxy expired in an earlier calendar month, and their breakage.
WITH c AS (
    SELECT client_id, month_year, card_proxy, breakage,
           (month_year % 10000) * 12 + (month_year // 10000) - 1 AS ord
    FROM card_expirations
), f AS (
    SELECT card_proxy, min(ord) AS first_ord FROM c WHERE card_proxy IS NOT NULL GROUP BY card_proxy
), m AS (
    SELECT c.*, coalesce(c.ord > f.first_ord, false) AS is_repeat
    FROM c LEFT JOIN f ON c.card_proxy = f.card_proxy
)
SELECT client_id, month_year, CAST(count(*) AS BIGINT) AS card_rows,
       CAST(count(*) FILTER (WHERE is_repeat) AS BIGINT) AS repeat_rows,
       CAST(sum(breakage) AS DECIMAL(19, 4)) AS total_breakage,
       CAST(coalesce(sum(breakage) FILTER (WHERE is_repeat), 0) AS DECIMAL(19, 4)) AS repeat_breakage
FROM m GROUP BY client_id, month_year
