-- Expired cards of every active report's listed clients, by month.
WITH listed AS (
    SELECT DISTINCT s.report_id, s.month_year,
           CASE WHEN regexp_matches(trim(i.item), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(i.item) AS BIGINT) END AS client_id
    FROM report_summaries s, unnest(string_split(s.client_ids, ',')) AS i(item)),
dim AS (
    SELECT CASE WHEN regexp_matches(trim(client_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(client_id) AS BIGINT) END AS client_id,
           CASE WHEN regexp_matches(trim(subprogram_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(subprogram_id) AS BIGINT) END AS subprogram_id,
           currency
    FROM program_clients),
currencies AS (
    SELECT client_id, currency,
           row_number() OVER (PARTITION BY client_id ORDER BY subprogram_id ASC NULLS LAST, currency DESC NULLS LAST) AS rn
    FROM dim WHERE client_id IS NOT NULL)
SELECT r.report_id, c.month_year, r.account_id, r.client_share, c.row_id, c.client_id, c.account_ending,
       CASE WHEN instr(c.address3, '_') > 0 THEN split_part(c.address3, '_', 1) ELSE rtrim(c.address3) END AS order_id,
       d.currency, CAST(c.expires_at AS DATE) AS expired_on, c.value_load, c.breakage
FROM listed l
JOIN report_configs r ON r.report_id = l.report_id AND r.active AND NOT r.deleted
JOIN card_expirations c ON c.month_year = l.month_year AND c.client_id = l.client_id
LEFT JOIN currencies d ON d.client_id = c.client_id AND d.rn = 1
