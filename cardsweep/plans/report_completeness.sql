-- Source rows that the program and settlement sheets do not show exactly once.
WITH dim AS (
    SELECT CASE WHEN regexp_matches(trim(client_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(client_id) AS BIGINT) END AS c,
           CASE WHEN regexp_matches(trim(subprogram_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(subprogram_id) AS BIGINT) END AS s
    FROM program_clients),
totals AS (
    SELECT m.*, (SELECT count(*) FROM dim WHERE c = m.client_id AND s = m.subprogram_id) AS shown FROM monthly_totals m)
SELECT 'programs' AS sheet, month_year, client_id, subprogram_id, CAST(NULL AS VARCHAR) AS report_id,
       CASE WHEN shown = 0 THEN 'no program' ELSE 'repeated program' END AS reason, shown AS times_shown, breakage AS amount
FROM totals WHERE shown <> 1
UNION ALL
SELECT 'settlement', month_year, NULL, NULL, report_id,
       CASE WHEN report_id NOT IN (SELECT report_id FROM report_configs) THEN 'no report'
            WHEN report_id NOT IN (SELECT report_id FROM report_configs WHERE active AND NOT deleted) THEN 'inactive report'
            ELSE 'no account' END, 0, breakage_owed
FROM report_summaries
WHERE report_id NOT IN (
    SELECT r.report_id FROM report_configs r JOIN billing_accounts a ON a.account_id = r.account_id WHERE r.active AND NOT r.deleted)
