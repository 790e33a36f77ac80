-- Settlement sheet for March 2021: detail rows, a blank row, totals per currency.
-- Divisions use scaled integers so that rounding is exact: for money m, m * 10000 is an integer.
WITH base AS (
    SELECT s.*, r.account_id, r.report_name, r.client_share, a.company_name,
           CAST(s.total_load * 10000 AS HUGEINT) AS load_u,
           CAST(s.total_breakage * 10000 AS HUGEINT) AS brk_u,
           CAST(s.shared_reissue_total * 10000 AS HUGEINT) AS srt_u,
           CAST(r.client_share * 100 AS HUGEINT) AS share_u
    FROM report_summaries s
    JOIN report_configs r ON r.report_id = s.report_id AND r.active AND NOT r.deleted
    JOIN billing_accounts a ON a.account_id = r.account_id
    WHERE s.month_year = 32021
), ledger AS (
    SELECT report_id, outstanding_balance,
           row_number() OVER (PARTITION BY report_id ORDER BY transaction_date DESC, transaction_id DESC) AS rn
    FROM ledger_entries
    WHERE upper(trim(trans_by)) = 'AUTO' AND transaction_date <= TIMESTAMP '2021-03-01 00:00:00'
), detail AS (
    SELECT b.account_id, upper(b.company_name) AS company_name, upper(b.report_name) AS report_name,
           b.client_ids, upper(b.client_names) AS client_names, b.currency, b.total_cards, b.total_load,
           CASE WHEN b.total_cards = 0 THEN CAST(0 AS DECIMAL(19, 4))
                ELSE CAST(CAST(sign(b.load_u) * sign(b.total_cards)
                               * ((2 * abs(b.load_u) + abs(b.total_cards)) // (2 * abs(b.total_cards)))
                          AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(19, 4)) END AS avg_load,
           b.total_breakage,
           CASE WHEN b.total_load = 0 THEN CAST(0 AS DECIMAL(12, 2))
                ELSE CAST(CAST(sign(b.brk_u) * sign(b.load_u) * ((abs(b.brk_u) * 10000) // abs(b.load_u))
                          AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(12, 2)) END AS breakage_pct,
           CASE WHEN upper(trim(b.currency)) = 'CAD'
                THEN CAST(CAST(sign(b.brk_u) * ((2 * abs(b.brk_u) * 12 + 100) // 200) AS DECIMAL(38, 0)) * 0.0001
                          AS DECIMAL(19, 4))
                ELSE CAST(0 AS DECIMAL(19, 4)) END AS vat_tax,
           b.shared_reissue_count, b.shared_reissue_total,
           CAST(CAST(sign((b.brk_u - b.srt_u) * (10000 - b.share_u))
                     * ((2 * abs((b.brk_u - b.srt_u) * (10000 - b.share_u)) + 10000) // 20000)
                AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(19, 4)) AS net_retained,
           CAST(b.client_share AS VARCHAR) || ' %' AS share_label,
           b.card_fee, b.unfunded_card_fee, b.client_reissue_count, b.client_reissue_total, b.adjustments,
           b.current_month_breakage,
           CAST(-abs(l.outstanding_balance) AS DECIMAL(19, 4)) AS previous_negative,
           b.breakage_owed, b.report_id
    FROM base b
    LEFT JOIN ledger l ON l.report_id = b.report_id AND l.rn = 1
), totals AS (
    SELECT 'Total' AS account_id, upper(trim(currency)) AS currency,
           CAST(sum(total_cards) AS BIGINT) AS total_cards,
           CAST(sum(total_load) AS DECIMAL(19, 4)) AS total_load,
           CAST(sum(total_breakage) AS DECIMAL(19, 4)) AS total_breakage,
           CAST(sum(vat_tax) AS DECIMAL(19, 4)) AS vat_tax,
           CAST(sum(shared_reissue_count) AS BIGINT) AS shared_reissue_count,
           CAST(sum(shared_reissue_total) AS DECIMAL(19, 4)) AS shared_reissue_total,
           CAST(sum(net_retained) AS DECIMAL(19, 4)) AS net_retained,
           CAST(sum(card_fee) AS DECIMAL(19, 4)) AS card_fee,
           CAST(sum(unfunded_card_fee) AS DECIMAL(19, 4)) AS unfunded_card_fee,
           CAST(sum(client_reissue_count) AS BIGINT) AS client_reissue_count,
           CAST(sum(client_reissue_total) AS DECIMAL(19, 4)) AS client_reissue_total,
           CAST(sum(adjustments) AS DECIMAL(19, 4)) AS adjustments,
           CAST(sum(current_month_breakage) AS DECIMAL(19, 4)) AS current_month_breakage,
           CAST(sum(previous_negative) AS DECIMAL(19, 4)) AS previous_negative,
           CAST(sum(breakage_owed) AS DECIMAL(19, 4)) AS breakage_owed
    FROM detail
    GROUP BY upper(trim(currency))
), sheet AS (
    SELECT 0 AS section, row_number() OVER (ORDER BY account_id NULLS FIRST, report_id NULLS FIRST,
               currency NULLS FIRST, client_ids NULLS FIRST, client_names NULLS FIRST, total_cards NULLS FIRST,
               total_load NULLS FIRST, total_breakage NULLS FIRST, current_month_breakage NULLS FIRST,
               breakage_owed NULLS FIRST) AS k, * FROM detail
    UNION ALL BY NAME
    SELECT 1 AS section, 0 AS k
    UNION ALL BY NAME
    SELECT 2 AS section, row_number() OVER (ORDER BY currency NULLS FIRST) AS k, * FROM totals
)
SELECT CAST(row_number() OVER (ORDER BY section, k) AS BIGINT) AS row_no,
       account_id, company_name, report_name, client_ids, client_names, currency, total_cards, total_load,
       CAST(avg_load AS DECIMAL(19, 4)) AS avg_load, total_breakage, CAST(breakage_pct AS DECIMAL(12, 2)) AS breakage_pct,
       vat_tax, shared_reissue_count, shared_reissue_total, net_retained, share_label, card_fee, unfunded_card_fee,
       client_reissue_count, client_reissue_total, adjustments, current_month_breakage, previous_negative,
       breakage_owed, report_id
FROM sheet
