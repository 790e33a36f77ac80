-- The newest fetched answer of every program-month without stored totals.
SELECT client_id, subprogram_id, month_year, client_name, subprogram_name, total_cards, total_load, breakage
FROM fetched_totals f
WHERE NOT EXISTS (SELECT 1 FROM monthly_totals m WHERE m.client_id IS NOT DISTINCT FROM f.client_id
                  AND m.subprogram_id IS NOT DISTINCT FROM f.subprogram_id AND m.month_year IS NOT DISTINCT FROM f.month_year)
QUALIFY row_number() OVER (PARTITION BY client_id, subprogram_id, month_year ORDER BY fetch_row_id DESC NULLS LAST) = 1
