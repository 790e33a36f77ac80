-- Rows the monthly-totals backfill appends for March 2021, without the clock column inserted_at.
WITH dim AS (
    SELECT CASE WHEN regexp_matches(trim(client_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(client_id) AS BIGINT) END AS client_id,
           CASE WHEN regexp_matches(trim(subprogram_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(subprogram_id) AS BIGINT) END AS subprogram_id
    FROM program_clients
), keys AS (
    SELECT DISTINCT client_id, subprogram_id FROM dim WHERE client_id IS NOT NULL AND subprogram_id IS NOT NULL
), names AS (
    SELECT client_id, subprogram_id, max(client_name) AS client_name, max(subprogram_name) AS subprogram_name
    FROM program_directory GROUP BY client_id, subprogram_id
)
SELECT k.client_id, k.subprogram_id, CAST(32021 AS INTEGER) AS month_year, n.client_name, n.subprogram_name,
       CAST(0 AS BIGINT) AS total_cards, CAST(0 AS DECIMAL(19, 4)) AS total_load, CAST(0 AS DECIMAL(19, 4)) AS breakage
FROM keys k
LEFT JOIN names n ON n.client_id = k.client_id AND n.subprogram_id = k.subprogram_id
WHERE NOT EXISTS (SELECT 1 FROM monthly_totals m WHERE m.month_year = 32021
                  AND m.client_id = k.client_id AND m.subprogram_id = k.subprogram_id)
