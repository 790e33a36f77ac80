-- Periods of one name per client; a day's name is the greatest in its import files.
WITH named AS (
    SELECT issuer_client_id AS client_id, CAST(work_of_date AS DATE) AS day, max(upper(trim(client_name))) AS client_name
    FROM profile_records JOIN import_headers USING (header_id)
    WHERE issuer_client_id IS NOT NULL AND trim(client_name) <> '' GROUP BY ALL),
starts AS (
    SELECT * FROM named
    QUALIFY client_name IS DISTINCT FROM lag(client_name) OVER (PARTITION BY client_id ORDER BY day))
SELECT client_id, client_name, day AS valid_from,
       CAST(lead(day) OVER (PARTITION BY client_id ORDER BY day) - 1 AS DATE) AS valid_to
FROM starts
