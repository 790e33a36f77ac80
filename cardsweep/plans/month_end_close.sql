-- Sheet manifest of the May 2021 close (report month March 2021), after both backfills:
-- every non-empty card page in text order of its name, then the program, settlement and payments sheets.
WITH dim AS (
    SELECT CASE WHEN regexp_matches(trim(client_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(client_id) AS BIGINT) END AS client_id, CASE WHEN regexp_matches(trim(subprogram_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(subprogram_id) AS BIGINT) END AS subprogram_id, currency
    FROM program_clients
), cur AS (
    SELECT client_id, currency
    FROM (SELECT client_id, currency,
                 row_number() OVER (PARTITION BY client_id ORDER BY subprogram_id ASC NULLS LAST,
                                    currency DESC NULLS LAST) AS rn
          FROM dim WHERE client_id IS NOT NULL)
    WHERE rn = 1
), prof AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY proxy_number ORDER BY record_id DESC) AS rn
                   FROM profile_records WHERE proxy_number IS NOT NULL)
    WHERE rn = 1
), cards AS (
    SELECT c.*, cur.currency, p.first_name AS registered_first_name, p.last_name AS registered_last_name, p.address_line1 AS registered_address1, p.address_line2 AS registered_address2, p.city AS registered_city, p.state AS registered_state, p.zip AS registered_zip, p.country_code AS registered_country
    FROM card_expirations c
    LEFT JOIN cur ON cur.client_id = c.client_id
    LEFT JOIN prof p ON p.proxy_number = c.card_proxy
    WHERE c.month_year = 32021
), paged AS (
    SELECT *, (row_number() OVER (PARTITION BY currency ORDER BY row_id) + 249999) // 250000 AS page
    FROM cards
), detail AS (
    SELECT month_year, row_id, client_id, client_name, account_ending, card_proxy,
           strftime(created_at, '%Y/%m/%d') || ' ET' AS created, currency, value_load, breakage,
           strftime(expires_at, '%Y/%m/%d') || ' ET' AS expiration,
           CASE WHEN instr(address3, '_') > 0 THEN split_part(address3, '_', 1) ELSE rtrim(address3) END AS order_id,
           CAST(NULL AS VARCHAR) AS program, CAST(NULL AS VARCHAR) AS location,
           first_name, last_name, address_line1, address_line2, city, state, zip, country_code, client_key, client_unique_id, comment, payment_ref, registered_first_name, registered_last_name, registered_address1, registered_address2, registered_city, registered_state, registered_zip, registered_country,
           CASE WHEN page = 1 THEN coalesce(currency, 'null')
                ELSE coalesce(currency, 'null') || '_' || CAST(page AS VARCHAR) END AS page_name
    FROM paged
), pdim AS (
    SELECT CASE WHEN regexp_matches(trim(client_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(client_id) AS BIGINT) END AS client_id, CASE WHEN regexp_matches(trim(subprogram_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(subprogram_id) AS BIGINT) END AS subprogram_id, currency
    FROM program_clients
), pkeys AS (
    SELECT DISTINCT client_id, subprogram_id FROM pdim WHERE client_id IS NOT NULL AND subprogram_id IS NOT NULL
), month_rows AS (
    SELECT client_id, subprogram_id FROM monthly_totals WHERE month_year = 32021
    UNION ALL
    SELECT k.client_id, k.subprogram_id FROM pkeys k
    WHERE NOT EXISTS (SELECT 1 FROM monthly_totals m WHERE m.month_year = 32021
                      AND m.client_id = k.client_id AND m.subprogram_id = k.subprogram_id)
), program AS (
    SELECT d.currency FROM month_rows m JOIN pdim d ON d.client_id = m.client_id AND d.subprogram_id = m.subprogram_id
), base AS (
    SELECT s.currency, s.breakage_owed
    FROM report_summaries s
    JOIN report_configs r ON r.report_id = s.report_id AND r.active AND NOT r.deleted
    JOIN billing_accounts a ON a.account_id = r.account_id
    WHERE s.month_year = 32021
), sheets AS (
    SELECT 0 AS grp, page_name AS k, 'CARD_DETAIL_' || page_name AS sheet_name, count(*) AS row_count
    FROM detail GROUP BY page_name
    UNION ALL
    SELECT 1, NULL, 'All_FIS_Client_IDs',
           count(*) + 1 + count(DISTINCT currency) + max(CASE WHEN currency IS NULL THEN 1 ELSE 0 END) FROM program
    UNION ALL
    SELECT 2, NULL, 'Client_Breakage',
           count(*) + 1 + count(DISTINCT upper(trim(currency)))
           + coalesce(max(CASE WHEN currency IS NULL THEN 1 ELSE 0 END), 0) FROM base
    UNION ALL
    SELECT 3, NULL, 'Payments', count(*) FILTER (WHERE breakage_owed > 0 OR breakage_owed IS NULL) FROM base
)
SELECT CAST(row_number() OVER (ORDER BY grp, k) AS INTEGER) AS position, sheet_name, CAST(row_count AS BIGINT) AS row_count
FROM sheets
