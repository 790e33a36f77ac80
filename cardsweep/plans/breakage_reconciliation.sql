-- Monthly totals against the card detail per client and month; a missing side counts as zero in the gaps.
WITH t AS (
    SELECT client_id, month_year, sum(total_cards) AS total_cards, CAST(sum(breakage) AS DECIMAL(19, 4)) AS total_breakage
    FROM monthly_totals GROUP BY client_id, month_year
), d AS (
    SELECT client_id, month_year, count(*) AS detail_cards, CAST(sum(breakage) AS DECIMAL(19, 4)) AS detail_breakage
    FROM card_expirations GROUP BY client_id, month_year
)
SELECT coalesce(t.client_id, d.client_id) AS client_id, coalesce(t.month_year, d.month_year) AS month_year,
       CAST(t.total_cards AS BIGINT) AS total_cards, CAST(d.detail_cards AS BIGINT) AS detail_cards,
       t.total_breakage, d.detail_breakage,
       CAST(coalesce(t.total_cards, 0) - coalesce(d.detail_cards, 0) AS BIGINT) AS cards_gap,
       CAST(coalesce(t.total_breakage, 0) - coalesce(d.detail_breakage, 0) AS DECIMAL(19, 4)) AS breakage_gap
FROM t FULL OUTER JOIN d ON d.client_id = t.client_id AND d.month_year = t.month_year
