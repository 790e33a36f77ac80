-- Values of every text column that each target type can hold.
WITH texts AS (
    UNPIVOT (SELECT order_id, order_kind, program_id, row_loc_id, funding_id, created_on, shipped_on, is_active, amount,
                    unsigned_ref, attributes FROM legacy_orders)
    ON COLUMNS(*) INTO NAME column_name VALUE raw),
filled AS (
    SELECT column_name, trim(raw) AS v FROM texts
    WHERE trim(raw) <> '' AND NOT regexp_full_match(trim(raw), '0000-00-00( 00:00:00(\.0+)?)?')),
names AS (SELECT unnest(['order_id', 'order_kind', 'program_id', 'row_loc_id', 'funding_id', 'created_on', 'shipped_on',
                         'is_active', 'amount', 'unsigned_ref', 'attributes']) AS column_name),
types AS (SELECT unnest(['BIGINT', 'UNSIGNED', 'BOOLEAN', 'DATE', 'TIMESTAMP', 'DECIMAL', 'DOUBLE', 'BINARY']) AS target_type),
judged AS (
    SELECT column_name, target_type, v, coalesce(CASE target_type
        WHEN 'BIGINT' THEN regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL
        WHEN 'UNSIGNED' THEN regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS DECIMAL(38, 0)) BETWEEN 0 AND 18446744073709551615
        WHEN 'BOOLEAN' THEN lower(v) IN ('1', 'b''1''', 'true', '0', 'b''0''', 'false')
        WHEN 'DATE' THEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(v AS DATE) IS NOT NULL
        WHEN 'TIMESTAMP' THEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(v AS TIMESTAMP) IS NOT NULL
        WHEN 'DECIMAL' THEN regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]{1,4})?') AND TRY_CAST(v AS DECIMAL(19, 4)) IS NOT NULL
        WHEN 'DOUBLE' THEN regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(v AS DOUBLE))
        ELSE regexp_full_match(v, '(0x)?([0-9A-Fa-f]{2})+') END, FALSE) AS fits
    FROM filled CROSS JOIN types)
SELECT column_name, target_type, count(v) AS filled, count(*) FILTER (fits) AS fitting, min(v) FILTER (NOT fits) AS misfit
FROM names CROSS JOIN types LEFT JOIN judged USING (column_name, target_type)
GROUP BY ALL
