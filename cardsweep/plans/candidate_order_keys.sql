-- One grouping for each candidate key.
WITH orders AS (
    SELECT *, CASE WHEN regexp_matches(trim(order_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(order_id) AS BIGINT) END AS order_number
    FROM legacy_orders)
SELECT 'order' AS key_name, '{' || '"order_number":' || to_json(order_number) || '}' AS key_value, count(*) AS row_count
FROM orders WHERE order_number IS NOT NULL GROUP BY order_number HAVING count(*) > 1
UNION ALL
SELECT 'order_version' AS key_name, '{' || '"order_number":' || to_json(order_number) || ',' || '"amount":' || to_json(amount) || '}' AS key_value, count(*) AS row_count
FROM orders WHERE order_number IS NOT NULL AND amount IS NOT NULL GROUP BY order_number, amount HAVING count(*) > 1
UNION ALL
SELECT 'reference' AS key_name, '{' || '"unsigned_ref":' || to_json(unsigned_ref) || '}' AS key_value, count(*) AS row_count
FROM orders WHERE unsigned_ref IS NOT NULL GROUP BY unsigned_ref HAVING count(*) > 1
UNION ALL
SELECT 'funding' AS key_name, '{' || '"order_kind":' || to_json(order_kind) || ',' || '"funding_id":' || to_json(funding_id) || '}' AS key_value, count(*) AS row_count
FROM orders WHERE order_kind IS NOT NULL AND funding_id IS NOT NULL GROUP BY order_kind, funding_id HAVING count(*) > 1
