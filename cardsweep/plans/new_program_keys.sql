-- Keys of the 2021-03-01 file missing from the dimension, with the currency and name to insert.
WITH f AS (
    SELECT max(header_id) AS header_id FROM import_headers WHERE CAST(work_of_date AS DATE) = DATE '2021-03-01'
), rows AS (
    SELECT p.* FROM profile_records p JOIN f ON p.header_id = f.header_id
    WHERE p.issuer_client_id IS NOT NULL AND p.subprogram_id IS NOT NULL
), dim AS (
    SELECT CASE WHEN regexp_matches(trim(client_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(client_id) AS BIGINT) END AS client_id, CASE WHEN regexp_matches(trim(subprogram_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(subprogram_id) AS BIGINT) END AS subprogram_id,
           currency, client_name
    FROM program_clients
), keys AS (
    SELECT k.client_id, k.subprogram_id, k.currency,
           (SELECT max(r.client_name) FROM rows r
            WHERE r.issuer_client_id = k.client_id AND r.subprogram_id = k.subprogram_id
              AND r.bin_currency IS NOT DISTINCT FROM k.currency) AS client_name
    FROM (SELECT issuer_client_id AS client_id, subprogram_id, max(bin_currency) AS currency
          FROM rows GROUP BY issuer_client_id, subprogram_id) k
    WHERE NOT EXISTS (SELECT 1 FROM dim d WHERE d.client_id = k.client_id AND d.subprogram_id = k.subprogram_id)
)
SELECT client_id, subprogram_id, currency, client_name FROM keys
