-- Migrated orders with real types, NULL placeholders and the list of failed conversions.
WITH typed AS (
    SELECT CASE WHEN regexp_matches(trim(order_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(order_id) AS BIGINT) END AS order_id,
           order_kind,
           CASE WHEN regexp_matches(trim(program_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(program_id) AS BIGINT) END AS program_id,
           CASE WHEN regexp_matches(trim(row_loc_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(row_loc_id) AS BIGINT) END AS row_loc_id,
           funding_id,
           CASE WHEN regexp_matches(trim(created_on), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN TRY_CAST(trim(created_on) AS TIMESTAMP) END AS created_on,
           CASE WHEN regexp_matches(trim(shipped_on), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(trim(shipped_on) AS DATE) END AS shipped_on,
           CASE WHEN lower(trim(is_active)) IN ('1', 'b''1''', 'true') THEN true WHEN lower(trim(is_active)) IN ('0', 'b''0''', 'false') THEN false END AS is_active,
           CASE WHEN regexp_matches(trim(amount), '^[+-]?[0-9]+(\.[0-9]{1,4})?$') THEN TRY_CAST(trim(amount) AS DECIMAL(19, 4)) END AS amount,
           CASE WHEN regexp_matches(trim(unsigned_ref), '^[+-]?[0-9]+$') AND TRY_CAST(trim(unsigned_ref) AS DECIMAL(38, 0)) BETWEEN 0 AND 18446744073709551615 THEN CAST(TRY_CAST(trim(unsigned_ref) AS DECIMAL(38, 0)) AS DECIMAL(20, 0)) END AS unsigned_ref,
           attributes,
           lower(hex(payload)) AS payload_hex,
           list_filter([CASE WHEN order_id IS NOT NULL AND trim(order_id) <> '' AND NOT starts_with(trim(order_id), '0000-00-00') AND (CASE WHEN regexp_matches(trim(order_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(order_id) AS BIGINT) END) IS NULL THEN 'order_id' END,
               CASE WHEN program_id IS NOT NULL AND trim(program_id) <> '' AND NOT starts_with(trim(program_id), '0000-00-00') AND (CASE WHEN regexp_matches(trim(program_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(program_id) AS BIGINT) END) IS NULL THEN 'program_id' END,
               CASE WHEN row_loc_id IS NOT NULL AND trim(row_loc_id) <> '' AND NOT starts_with(trim(row_loc_id), '0000-00-00') AND (CASE WHEN regexp_matches(trim(row_loc_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(row_loc_id) AS BIGINT) END) IS NULL THEN 'row_loc_id' END,
               CASE WHEN created_on IS NOT NULL AND trim(created_on) <> '' AND NOT starts_with(trim(created_on), '0000-00-00') AND (CASE WHEN regexp_matches(trim(created_on), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN TRY_CAST(trim(created_on) AS TIMESTAMP) END) IS NULL THEN 'created_on' END,
               CASE WHEN shipped_on IS NOT NULL AND trim(shipped_on) <> '' AND NOT starts_with(trim(shipped_on), '0000-00-00') AND (CASE WHEN regexp_matches(trim(shipped_on), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(trim(shipped_on) AS DATE) END) IS NULL THEN 'shipped_on' END,
               CASE WHEN is_active IS NOT NULL AND trim(is_active) <> '' AND NOT starts_with(trim(is_active), '0000-00-00') AND (CASE WHEN lower(trim(is_active)) IN ('1', 'b''1''', 'true') THEN true WHEN lower(trim(is_active)) IN ('0', 'b''0''', 'false') THEN false END) IS NULL THEN 'is_active' END,
               CASE WHEN amount IS NOT NULL AND trim(amount) <> '' AND NOT starts_with(trim(amount), '0000-00-00') AND (CASE WHEN regexp_matches(trim(amount), '^[+-]?[0-9]+(\.[0-9]{1,4})?$') THEN TRY_CAST(trim(amount) AS DECIMAL(19, 4)) END) IS NULL THEN 'amount' END,
               CASE WHEN unsigned_ref IS NOT NULL AND trim(unsigned_ref) <> '' AND NOT starts_with(trim(unsigned_ref), '0000-00-00') AND (CASE WHEN regexp_matches(trim(unsigned_ref), '^[+-]?[0-9]+$') AND TRY_CAST(trim(unsigned_ref) AS DECIMAL(38, 0)) BETWEEN 0 AND 18446744073709551615 THEN CAST(TRY_CAST(trim(unsigned_ref) AS DECIMAL(38, 0)) AS DECIMAL(20, 0)) END) IS NULL THEN 'unsigned_ref' END], lambda x: x IS NOT NULL) AS failed,
           order_id AS raw_order_id, order_kind AS raw_order_kind, program_id AS raw_program_id,
           row_loc_id AS raw_row_loc_id, funding_id AS raw_funding_id, created_on AS raw_created_on,
           shipped_on AS raw_shipped_on, is_active AS raw_is_active, amount AS raw_amount,
           unsigned_ref AS raw_unsigned_ref, attributes AS raw_attributes, payload AS raw_payload
    FROM legacy_orders
)
SELECT order_id, order_kind, program_id, row_loc_id, funding_id, created_on, shipped_on, is_active, amount,
       unsigned_ref, attributes, payload_hex, failed
FROM typed
