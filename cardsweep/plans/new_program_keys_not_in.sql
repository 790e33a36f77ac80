-- Literal NOT IN insert set of the 2021-03-01 file against the dimension's text keys.
WITH f AS (
    SELECT max(header_id) AS header_id FROM import_headers WHERE CAST(work_of_date AS DATE) = DATE '2021-03-01'
), staged AS (
    SELECT DISTINCT p.issuer_client_id, p.client_name, p.subprogram_id, p.bin_currency
    FROM profile_records p JOIN f ON p.header_id = f.header_id
)
SELECT issuer_client_id AS client_id, subprogram_id, bin_currency AS currency, client_name
FROM staged
WHERE CAST(issuer_client_id AS VARCHAR) || '-' || CAST(subprogram_id AS VARCHAR)
      NOT IN (SELECT rtrim(client_id || '-' || subprogram_id) FROM program_clients)
