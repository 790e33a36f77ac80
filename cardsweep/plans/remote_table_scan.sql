-- Ledger entries with their report's account, name and flags.
SELECT l.transaction_id, l.report_id, r.account_id, r.report_name, l.transaction_date, l.trans_by,
       l.outstanding_balance, r.active, r.deleted
FROM ledger_entries l LEFT JOIN report_configs r ON r.report_id = l.report_id
