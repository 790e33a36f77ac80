-- Files, records and missed programs of every calendar day from the first import to the last.
WITH files AS (
    SELECT header_id, record_count, CAST(work_of_date AS DATE) AS day,
           header_id = max(header_id) OVER (PARTITION BY CAST(work_of_date AS DATE)) AS used
    FROM import_headers),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM files),
per_day AS (SELECT day, count(*) AS n, max(header_id) AS used_id, CAST(sum(record_count) AS BIGINT) AS declared FROM files GROUP BY day),
records AS (SELECT f.day, f.used, p.issuer_client_id AS c, p.subprogram_id AS s FROM profile_records p JOIN files f USING (header_id)),
loaded AS (SELECT day, count(*) AS n, count(*) FILTER (NOT used) AS unused FROM records GROUP BY day),
missed AS (
    SELECT day, count(*) AS n
    FROM (SELECT DISTINCT day, c, s FROM records WHERE NOT used AND c IS NOT NULL AND s IS NOT NULL) u
    WHERE NOT EXISTS (SELECT 1 FROM records r WHERE r.used AND r.c = u.c AND r.s = u.s AND r.day <= u.day)
      AND NOT EXISTS (SELECT 1 FROM program_clients d WHERE TRY_CAST(trim(d.client_id) AS BIGINT) = u.c
                      AND TRY_CAST(trim(d.subprogram_id) AS BIGINT) = u.s)
    GROUP BY day)
SELECT days.day AS work_date, coalesce(per_day.n, 0) AS file_count, used_id AS used_header_id, declared AS declared_records,
       coalesce(loaded.n, 0) AS loaded_records, coalesce(unused, 0) AS unused_records, coalesce(missed.n, 0) AS missed_keys
FROM days LEFT JOIN per_day USING (day) LEFT JOIN loaded USING (day) LEFT JOIN missed USING (day)
