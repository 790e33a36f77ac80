-- Payments sheet of every month with summaries.
SELECT s.month_year, r.account_id, upper(a.company_name) AS company_name, upper(r.report_name) AS report_name,
       s.currency, s.breakage_owed, upper(r.remittance) AS remittance
FROM report_summaries s
JOIN report_configs r ON r.report_id = s.report_id AND r.active AND NOT r.deleted
JOIN billing_accounts a ON a.account_id = r.account_id
WHERE s.breakage_owed > 0 OR s.breakage_owed IS NULL
