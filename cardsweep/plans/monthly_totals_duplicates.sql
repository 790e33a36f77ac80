-- Program-months with more than one totals row.
WITH g AS (
    SELECT client_id, subprogram_id, month_year, count(*) AS row_count, max(total_cards) - min(total_cards) AS cards_spread
    FROM monthly_totals GROUP BY client_id, subprogram_id, month_year HAVING count(*) > 1
), v AS (
    SELECT client_id, subprogram_id, month_year, count(*) AS variant_count
    FROM (SELECT DISTINCT * FROM monthly_totals) GROUP BY client_id, subprogram_id, month_year
)
SELECT g.client_id, g.subprogram_id, g.month_year, CAST(g.row_count AS BIGINT) AS row_count,
       CAST(v.variant_count AS BIGINT) AS variant_count, CAST(g.cards_spread AS BIGINT) AS cards_spread
FROM g JOIN v ON v.client_id = g.client_id AND v.subprogram_id = g.subprogram_id AND v.month_year = g.month_year
