-- Cards with several records for the day of their latest change.
SELECT proxy_number, CAST(changed_at AS DATE) AS changed_on, count(*) AS row_count, count(DISTINCT struct_pack(first_name := first_name, last_name := last_name, address_line1 := address_line1, address_line2 := address_line2, city := city, state := state, zip := zip, country_code := country_code)) AS variant_count
FROM (SELECT *, max(CAST(changed_at AS DATE)) OVER (PARTITION BY proxy_number) AS newest FROM profile_records WHERE proxy_number IS NOT NULL)
WHERE CAST(changed_at AS DATE) = newest GROUP BY ALL HAVING count(*) > 1
