-- Program and location of each March 2021 card through its order, batch order or funding request.
WITH cards AS (
    SELECT row_id, CASE WHEN instr(address3, '_') > 0 THEN split_part(address3, '_', 1) ELSE rtrim(address3) END AS order_id,
           client_ref
    FROM card_expirations WHERE month_year = 32021
), legacy AS (
    SELECT order_kind, funding_id, CASE WHEN regexp_matches(trim(order_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(order_id) AS BIGINT) END AS id, CASE WHEN regexp_matches(trim(program_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(program_id) AS BIGINT) END AS prog,
           CASE WHEN regexp_matches(trim(row_loc_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(row_loc_id) AS BIGINT) END AS loc
    FROM legacy_orders
), o AS (SELECT id, min(prog) AS prog, min(loc) AS loc FROM legacy WHERE order_kind = 'ORDER' AND id IS NOT NULL GROUP BY id),
b AS (SELECT id, min(prog) AS prog, min(loc) AS loc FROM legacy WHERE order_kind = 'BATCH' AND id IS NOT NULL GROUP BY id),
f AS (SELECT funding_id, min(prog) AS prog, min(loc) AS loc FROM legacy WHERE order_kind = 'FUNDING' AND funding_id IS NOT NULL GROUP BY funding_id),
ids AS (
    SELECT c.row_id, c.order_id, coalesce(o.prog, b.prog, f.prog) AS program_id, coalesce(o.loc, b.loc, f.loc) AS row_loc_id
    FROM cards c
    LEFT JOIN o ON o.id = CASE WHEN regexp_matches(trim(c.order_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(c.order_id) AS BIGINT) END
    LEFT JOIN b ON b.id = CASE WHEN regexp_matches(trim(c.order_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(c.order_id) AS BIGINT) END
    LEFT JOIN f ON f.funding_id = c.client_ref
), programs AS (SELECT program_id, max(upper(trim(program_name))) AS program FROM program_locations GROUP BY program_id)
SELECT i.row_id, i.order_id, i.program_id, i.row_loc_id, p.program,
       upper(l.location_id || ' - ' || l.location_name) AS location
FROM ids i
LEFT JOIN programs p ON p.program_id = i.program_id
LEFT JOIN program_locations l ON l.row_loc_id = i.row_loc_id
