-- Program sheet for March 2021; to date counts year <= 2021 and month <= 3 separately.
-- Divisions use scaled integers so that half-up rounding is exact.
WITH dim AS (
    SELECT CASE WHEN regexp_matches(trim(client_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(client_id) AS BIGINT) END AS client_id,
           CASE WHEN regexp_matches(trim(subprogram_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(subprogram_id) AS BIGINT) END AS subprogram_id,
           currency
    FROM program_clients
), td AS (
    SELECT client_id, subprogram_id,
           CAST(sum(total_cards) AS BIGINT) AS cards_to_date,
           CAST(sum(total_load) AS DECIMAL(19, 4)) AS load_to_date,
           CAST(sum(breakage) AS DECIMAL(19, 4)) AS breakage_to_date
    FROM monthly_totals
    WHERE month_year % 10000 <= 2021 AND month_year // 10000 <= 3
    GROUP BY client_id, subprogram_id
), raw AS (
    SELECT m.client_id AS cid, m.subprogram_id AS sid, upper(m.client_name) AS client_name,
           upper(m.subprogram_name) AS subprogram_name, d.currency, m.total_cards, m.total_load, m.breakage,
           td.cards_to_date, td.load_to_date, td.breakage_to_date,
           CAST(m.total_load * 10000 AS HUGEINT) AS l_u, CAST(m.breakage * 10000 AS HUGEINT) AS b_u,
           CAST(td.load_to_date * 10000 AS HUGEINT) AS ltd_u, CAST(td.breakage_to_date * 10000 AS HUGEINT) AS btd_u
    FROM monthly_totals m
    JOIN dim d ON d.client_id = m.client_id AND d.subprogram_id = m.subprogram_id
    JOIN td ON td.client_id = m.client_id AND td.subprogram_id = m.subprogram_id
    WHERE m.month_year = 32021
), detail AS (
    SELECT cid, sid, CAST(cid AS VARCHAR) AS client_id, client_name, CAST(sid AS VARCHAR) AS subprogram_id,
           subprogram_name, currency, total_cards, total_load,
           CASE WHEN total_cards = 0 THEN NULL
                ELSE CAST(CAST((sign(l_u) * sign(total_cards) * ((2 * abs(l_u) + abs(total_cards)) // (2 * abs(total_cards)))) AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(19, 4)) END AS avg_load,
           breakage AS net_breakage,
           CASE WHEN total_load = 0 THEN NULL
                ELSE CAST(CAST((sign(b_u * 10000) * sign(l_u) * ((2 * abs(b_u * 10000) + abs(l_u)) // (2 * abs(l_u)))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(12, 2)) END AS breakage_pct,
           cards_to_date, load_to_date,
           CASE WHEN cards_to_date = 0 THEN NULL
                ELSE CAST(CAST((sign(ltd_u) * sign(cards_to_date) * ((2 * abs(ltd_u) + abs(cards_to_date)) // (2 * abs(cards_to_date)))) AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(19, 4)) END AS avg_load_to_date,
           breakage_to_date,
           CASE WHEN load_to_date = 0 THEN NULL
                ELSE CAST(CAST((sign(btd_u * 100) * sign(ltd_u) * ((2 * abs(btd_u * 100) + abs(ltd_u)) // (2 * abs(ltd_u)))) AS DECIMAL(38, 0)) AS DECIMAL(12, 2)) END AS breakage_pct_to_date
    FROM raw
), totals AS (
    SELECT 'Total' AS client_id, currency,
           CAST(sum(total_cards) AS BIGINT) AS total_cards, CAST(sum(total_load) AS DECIMAL(19, 4)) AS total_load,
           CAST(sum(avg_load) AS DECIMAL(19, 4)) AS avg_load, CAST(sum(net_breakage) AS DECIMAL(19, 4)) AS net_breakage,
           CAST(sum(cards_to_date) AS BIGINT) AS cards_to_date, CAST(sum(load_to_date) AS DECIMAL(19, 4)) AS load_to_date,
           CAST(sum(avg_load_to_date) AS DECIMAL(19, 4)) AS avg_load_to_date,
           CAST(sum(breakage_to_date) AS DECIMAL(19, 4)) AS breakage_to_date
    FROM detail GROUP BY currency
), sheet AS (
    SELECT 0 AS section, row_number() OVER (ORDER BY client_name NULLS FIRST, cid NULLS FIRST, sid NULLS FIRST,
               currency NULLS FIRST, subprogram_name NULLS FIRST, total_cards NULLS FIRST, total_load NULLS FIRST,
               net_breakage NULLS FIRST, cards_to_date NULLS FIRST, load_to_date NULLS FIRST,
               breakage_to_date NULLS FIRST) AS k, * EXCLUDE (cid, sid) FROM detail
    UNION ALL BY NAME
    SELECT 1 AS section, 0 AS k
    UNION ALL BY NAME
    SELECT 2 AS section, row_number() OVER (ORDER BY currency NULLS FIRST) AS k, * FROM totals
)
SELECT CAST(row_number() OVER (ORDER BY section, k) AS BIGINT) AS row_no, client_id, client_name, subprogram_id, subprogram_name, currency, total_cards, total_load, CAST(avg_load AS DECIMAL(19, 4)) AS avg_load, net_breakage, CAST(breakage_pct AS DECIMAL(12, 2)) AS breakage_pct, cards_to_date, load_to_date, CAST(avg_load_to_date AS DECIMAL(19, 4)) AS avg_load_to_date, breakage_to_date, CAST(breakage_pct_to_date AS DECIMAL(12, 2)) AS breakage_pct_to_date
FROM sheet
