-- All stored summaries, and the newest computed one where an active report has none for the month.
SELECT 'stored' AS source, CAST(NULL AS TIMESTAMP) AS computed_at, * FROM report_summaries
UNION ALL
SELECT * FROM (
    SELECT 'computed', c.* EXCLUDE (summary_id) FROM computed_summaries c
    WHERE report_id IN (SELECT report_id FROM report_configs WHERE active AND NOT deleted)
      AND NOT EXISTS (SELECT 1 FROM report_summaries r WHERE r.report_id = c.report_id AND r.month_year = c.month_year)
    QUALIFY row_number() OVER (PARTITION BY report_id, month_year ORDER BY summary_id DESC NULLS LAST) = 1)
