-- Settlement detail rows of every month, the carried balance taken at each month's first instant.
WITH base AS (
    SELECT s.*, r.account_id, r.report_name, r.client_share, a.company_name,
           make_timestamp(s.month_year % 10000, s.month_year // 10000, 1, 0, 0, 0) AS cutoff,
           CAST(s.total_load * 10000 AS HUGEINT) AS load_u,
           CAST(s.total_breakage * 10000 AS HUGEINT) AS brk_u,
           CAST(s.shared_reissue_total * 10000 AS HUGEINT) AS srt_u,
           CAST(r.client_share * 100 AS HUGEINT) AS share_u
    FROM report_summaries s
    JOIN report_configs r ON r.report_id = s.report_id AND r.active AND NOT r.deleted
    JOIN billing_accounts a ON a.account_id = r.account_id
), targets AS (
    SELECT DISTINCT report_id, month_year, cutoff FROM base
), carried AS (
    SELECT report_id, month_year, balance
    FROM (SELECT t.report_id, t.month_year, l.outstanding_balance AS balance,
                 row_number() OVER (PARTITION BY t.report_id, t.month_year
                                    ORDER BY l.transaction_date DESC, l.transaction_id DESC) AS rn
          FROM targets t
          JOIN ledger_entries l ON l.report_id = t.report_id AND upper(trim(l.trans_by)) = 'AUTO'
                               AND l.transaction_date <= t.cutoff)
    WHERE rn = 1
)
SELECT b.month_year, b.account_id, upper(b.company_name) AS company_name, upper(b.report_name) AS report_name,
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
       b.current_month_breakage, CAST(-abs(c.balance) AS DECIMAL(19, 4)) AS previous_negative,
       b.breakage_owed, b.report_id
FROM base b
LEFT JOIN carried c ON c.report_id = b.report_id AND c.month_year = b.month_year
