-- Active, undeleted reports without a summary for March 2021.
SELECT r.report_id, r.account_id, CAST(32021 AS INTEGER) AS month_year
FROM report_configs r
WHERE r.active AND NOT r.deleted
  AND NOT EXISTS (SELECT 1 FROM report_summaries s WHERE s.report_id = r.report_id AND s.month_year = 32021)
