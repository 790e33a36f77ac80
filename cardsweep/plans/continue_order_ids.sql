-- New ids after the greatest usable order id, in text order of the other columns.
WITH ids AS (SELECT *, CASE WHEN regexp_matches(trim(order_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(order_id) AS BIGINT) END AS parsed FROM legacy_orders),
top AS (SELECT coalesce(max(parsed), 0) AS m FROM ids)
SELECT CAST(top.m + row_number() OVER (ORDER BY unsigned_ref NULLS FIRST, created_on NULLS FIRST, amount NULLS FIRST, program_id NULLS FIRST, row_loc_id NULLS FIRST, funding_id NULLS FIRST, shipped_on NULLS FIRST, is_active NULLS FIRST, attributes NULLS FIRST, order_kind NULLS FIRST) AS BIGINT) AS new_id, unsigned_ref, created_on, amount, program_id, row_loc_id, funding_id, shipped_on, is_active, attributes, order_kind
FROM ids, top
WHERE parsed IS NULL
