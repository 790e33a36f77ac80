-- Last automatic ledger entry per report at or before 2021-03-01 00:00.
WITH ranked AS (
    SELECT report_id, transaction_id, transaction_date, outstanding_balance,
           row_number() OVER (PARTITION BY report_id ORDER BY transaction_date DESC, transaction_id DESC) AS rn
    FROM ledger_entries
    WHERE upper(trim(trans_by)) = 'AUTO' AND transaction_date <= TIMESTAMP '2021-03-01 00:00:00'
)
SELECT report_id, transaction_id, transaction_date, outstanding_balance,
       CAST(-abs(outstanding_balance) AS DECIMAL(19, 4)) AS carried
FROM ranked WHERE rn = 1
