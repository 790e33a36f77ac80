-- Card detail of every expiry month; pages numbered per month and currency.
WITH dim AS (
    SELECT CASE WHEN regexp_matches(trim(client_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(client_id) AS BIGINT) END AS client_id, CASE WHEN regexp_matches(trim(subprogram_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(subprogram_id) AS BIGINT) END AS subprogram_id, currency
    FROM program_clients
), cur AS (
    SELECT client_id, currency
    FROM (SELECT client_id, currency,
                 row_number() OVER (PARTITION BY client_id ORDER BY subprogram_id ASC NULLS LAST,
                                    currency DESC NULLS LAST) AS rn
          FROM dim WHERE client_id IS NOT NULL)
    WHERE rn = 1
), prof AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY proxy_number ORDER BY record_id DESC) AS rn
                   FROM profile_records WHERE proxy_number IS NOT NULL)
    WHERE rn = 1
), cards AS (
    SELECT c.*, cur.currency, p.first_name AS registered_first_name, p.last_name AS registered_last_name, p.address_line1 AS registered_address1, p.address_line2 AS registered_address2, p.city AS registered_city, p.state AS registered_state, p.zip AS registered_zip, p.country_code AS registered_country
    FROM card_expirations c
    LEFT JOIN cur ON cur.client_id = c.client_id
    LEFT JOIN prof p ON p.proxy_number = c.card_proxy
    
), paged AS (
    SELECT *, (row_number() OVER (PARTITION BY month_year, currency ORDER BY row_id) + 249999) // 250000 AS page
    FROM cards
), detail AS (
    SELECT month_year, row_id, client_id, client_name, account_ending, card_proxy,
           strftime(created_at, '%Y/%m/%d') || ' ET' AS created, currency, value_load, breakage,
           strftime(expires_at, '%Y/%m/%d') || ' ET' AS expiration,
           CASE WHEN instr(address3, '_') > 0 THEN split_part(address3, '_', 1) ELSE rtrim(address3) END AS order_id,
           CAST(NULL AS VARCHAR) AS program, CAST(NULL AS VARCHAR) AS location,
           first_name, last_name, address_line1, address_line2, city, state, zip, country_code, client_key, client_unique_id, comment, payment_ref, registered_first_name, registered_last_name, registered_address1, registered_address2, registered_city, registered_state, registered_zip, registered_country,
           CASE WHEN page = 1 THEN coalesce(currency, 'null')
                ELSE coalesce(currency, 'null') || '_' || CAST(page AS VARCHAR) END AS page_name
    FROM paged
)
SELECT row_id, client_id, client_name, account_ending, card_proxy, created, currency, value_load, breakage, expiration, order_id, program, location, first_name, last_name, address_line1, address_line2, city, state, zip, country_code, client_key, client_unique_id, comment, payment_ref, registered_first_name, registered_last_name, registered_address1, registered_address2, registered_city, registered_state, registered_zip, registered_country, page_name, month_year
FROM detail
