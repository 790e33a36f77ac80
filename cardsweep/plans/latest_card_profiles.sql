-- Newest loaded profile (greatest record_id) of every proxy.
SELECT proxy_number, record_id, header_id, first_name, last_name, address_line1, address_line2, city, state, zip, country_code, changed_at
FROM (SELECT *, row_number() OVER (PARTITION BY proxy_number ORDER BY record_id DESC) AS rn
      FROM profile_records WHERE proxy_number IS NOT NULL)
WHERE rn = 1
