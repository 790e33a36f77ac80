-- Names each row had before and after every day whose file holds its client.
WITH files AS (SELECT CAST(work_of_date AS DATE) AS work_date, max(header_id) AS header_id FROM import_headers GROUP BY 1),
recs AS (
  SELECT f.work_date, p.header_id, p.issuer_client_id AS client_id, p.subprogram_id, p.bin_currency, p.client_name
  FROM profile_records p JOIN files f ON p.header_id = f.header_id
  WHERE p.issuer_client_id IS NOT NULL AND p.subprogram_id IS NOT NULL),
days AS (SELECT client_id, work_date, header_id, max(client_name) AS name FROM recs GROUP BY ALL),
dim AS (
  SELECT row_number() OVER () AS row_no,
         TRY_CAST(CASE WHEN regexp_full_match(trim(client_id), '[+-]?[0-9]+') THEN trim(client_id) END AS BIGINT) AS client_id,
         TRY_CAST(CASE WHEN regexp_full_match(trim(subprogram_id), '[+-]?[0-9]+') THEN trim(subprogram_id) END AS BIGINT) AS subprogram_id,
         currency, client_name
  FROM program_clients),
firsts AS (
  SELECT client_id, subprogram_id, min(work_date) AS since FROM recs r
  WHERE NOT EXISTS (SELECT 1 FROM dim d WHERE d.client_id = r.client_id AND d.subprogram_id = r.subprogram_id)
  GROUP BY ALL),
born AS (
  SELECT f.client_id, f.subprogram_id, f.since, max(r.bin_currency) AS currency
  FROM firsts f JOIN recs r ON r.client_id = f.client_id AND r.subprogram_id = f.subprogram_id AND r.work_date = f.since
  GROUP BY ALL),
named AS (
  SELECT d.row_no, d.client_id, d.subprogram_id, d.currency, x.work_date, x.header_id, x.name,
         lag(x.name, 1, d.client_name) OVER (PARTITION BY d.row_no ORDER BY x.work_date) AS old_name, FALSE AS is_new
  FROM dim d JOIN days x ON x.client_id = d.client_id
  UNION ALL
  SELECT NULL, b.client_id, b.subprogram_id, b.currency, x.work_date, x.header_id, x.name,
         lag(x.name) OVER (PARTITION BY b.client_id, b.subprogram_id ORDER BY x.work_date), x.work_date = b.since
  FROM born b JOIN days x ON x.client_id = b.client_id AND x.work_date >= b.since)
SELECT work_date, header_id, CASE WHEN is_new THEN 'insert' ELSE 'rename' END AS change, client_id, subprogram_id,
       currency, CASE WHEN NOT is_new THEN old_name END AS old_name, name AS new_name
FROM named WHERE is_new OR old_name IS DISTINCT FROM name
