-- Report-months with more than one settlement summary.
WITH g AS (
    SELECT report_id, month_year, count(*) AS row_count FROM report_summaries GROUP BY report_id, month_year HAVING count(*) > 1
), v AS (
    SELECT report_id, month_year, count(*) AS variant_count FROM (SELECT DISTINCT * FROM report_summaries) GROUP BY report_id, month_year
)
SELECT g.report_id, g.month_year, CAST(g.row_count AS BIGINT) AS row_count, CAST(v.variant_count AS BIGINT) AS variant_count
FROM g JOIN v ON v.report_id = g.report_id AND v.month_year = g.month_year
