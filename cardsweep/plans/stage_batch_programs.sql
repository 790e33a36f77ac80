-- Distinct client, name, subprogram and currency of the 2021-03-01 import file.
WITH f AS (
    SELECT max(header_id) AS header_id FROM import_headers WHERE CAST(work_of_date AS DATE) = DATE '2021-03-01'
)
SELECT DISTINCT p.issuer_client_id, p.client_name, p.subprogram_id, p.bin_currency
FROM profile_records p JOIN f ON p.header_id = f.header_id
