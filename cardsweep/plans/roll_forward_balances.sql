-- Balances month by month: each month's opening is the negative left by the month before.
WITH RECURSIVE months AS (
    SELECT report_id, month_year, coalesce(sum(current_month_breakage), 0) AS month_amount,
           row_number() OVER (PARTITION BY report_id ORDER BY month_year % 10000, month_year // 10000) AS n
    FROM (SELECT DISTINCT * FROM report_summaries) GROUP BY report_id, month_year),
last_entry AS (
    SELECT m.report_id, l.outstanding_balance,
           row_number() OVER (PARTITION BY m.report_id ORDER BY l.transaction_date DESC, l.transaction_id DESC) AS rn
    FROM months m JOIN ledger_entries l ON l.report_id = m.report_id AND upper(trim(l.trans_by)) = 'AUTO'
         AND l.transaction_date <= make_timestamp(m.month_year % 10000, m.month_year // 10000, 1, 0, 0, 0)
    WHERE m.n = 1),
walk AS (
    SELECT m.report_id, m.month_year, m.n, CAST(coalesce(-abs(e.outstanding_balance), 0) AS DECIMAL(19, 4)) AS opening,
           CAST(m.month_amount AS DECIMAL(19, 4)) AS month_amount
    FROM months m LEFT JOIN last_entry e ON e.report_id = m.report_id AND e.rn = 1 WHERE m.n = 1
    UNION ALL
    SELECT m.report_id, m.month_year, m.n, CAST(least(w.opening + w.month_amount, 0) AS DECIMAL(19, 4)),
           CAST(m.month_amount AS DECIMAL(19, 4))
    FROM walk w JOIN months m ON m.report_id = w.report_id AND m.n = w.n + 1)
SELECT report_id, month_year, opening, month_amount, CAST(opening + month_amount AS DECIMAL(19, 4)) AS owed,
       CAST(least(opening + month_amount, 0) AS DECIMAL(19, 4)) AS closing
FROM walk
