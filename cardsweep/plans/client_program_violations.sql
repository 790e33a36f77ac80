-- Repeated integer keys, NULL columns and non-integer ids of the client-program dimension.
WITH dim AS (
    SELECT CASE WHEN regexp_matches(trim(client_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(client_id) AS BIGINT) END AS client_id, CASE WHEN regexp_matches(trim(subprogram_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(subprogram_id) AS BIGINT) END AS subprogram_id,
           currency, client_name
    FROM program_clients
), raw AS (
    SELECT client_id AS c, subprogram_id AS s, currency FROM program_clients
), checks AS (
    SELECT 'duplicate_key' AS "check", client_id, subprogram_id, count(*) AS row_count
    FROM dim WHERE client_id IS NOT NULL AND subprogram_id IS NOT NULL
    GROUP BY client_id, subprogram_id HAVING count(*) > 1
    UNION ALL SELECT 'null_client_id', NULL, NULL, count(*) FILTER (WHERE c IS NULL) FROM raw
    UNION ALL SELECT 'null_subprogram_id', NULL, NULL, count(*) FILTER (WHERE s IS NULL) FROM raw
    UNION ALL SELECT 'null_currency', NULL, NULL, count(*) FILTER (WHERE currency IS NULL) FROM raw
    UNION ALL SELECT 'bad_client_id', NULL, NULL,
        count(*) FILTER (WHERE c IS NOT NULL AND NOT regexp_matches(trim(c), '^[+-]?[0-9]+$')) FROM raw
    UNION ALL SELECT 'bad_subprogram_id', NULL, NULL,
        count(*) FILTER (WHERE s IS NOT NULL AND NOT regexp_matches(trim(s), '^[+-]?[0-9]+$')) FROM raw
)
SELECT "check", CAST(client_id AS BIGINT) AS client_id, CAST(subprogram_id AS BIGINT) AS subprogram_id,
       CAST(row_count AS BIGINT) AS row_count
FROM checks WHERE row_count > 0
