-- Each summary's month and owed amounts against its own figures and the balance carried into the month.
WITH summaries AS (
    SELECT row_number() OVER () AS n, * FROM (
        SELECT 'stored' AS source, * FROM report_summaries
        UNION ALL SELECT 'computed', * EXCLUDE (summary_id, computed_at) FROM computed_summaries)),
carried AS (
    SELECT s.n, -abs(l.outstanding_balance) AS previous_negative
    FROM summaries s JOIN ledger_entries l ON l.report_id = s.report_id
        AND l.transaction_date <= make_date(s.month_year % 10000, s.month_year // 10000, 1)
    WHERE upper(trim(l.trans_by)) = 'AUTO'
    QUALIFY row_number() OVER (PARTITION BY s.n ORDER BY l.transaction_date DESC, l.transaction_id DESC) = 1),
shares AS (SELECT report_id, max(client_share) AS client_share FROM report_configs GROUP BY report_id),
expected AS (
    SELECT s.*, client_share, previous_negative,
           CAST(round(CAST((total_breakage - shared_reissue_total) AS DECIMAL(22, 4)) * client_share * 0.01
                      - coalesce(card_fee, 0) - coalesce(unfunded_card_fee, 0) - coalesce(client_reissue_total, 0)
                      - coalesce(adjustments, 0), 4) AS DECIMAL(19, 4)) AS expected_month,
           current_month_breakage + coalesce(previous_negative, 0) AS expected_owed
    FROM summaries s LEFT JOIN shares USING (report_id) LEFT JOIN carried USING (n)),
gaps AS (SELECT *, current_month_breakage - expected_month AS month_gap, breakage_owed - expected_owed AS owed_gap FROM expected)
SELECT source, report_id, month_year, client_share, current_month_breakage, expected_month, month_gap, previous_negative,
       breakage_owed, expected_owed, owed_gap,
       CASE WHEN abs(month_gap) > 0.01 OR abs(owed_gap) > 0.01 THEN false
            WHEN month_gap IS NULL OR owed_gap IS NULL THEN NULL ELSE true END AS adds_up
FROM gaps
