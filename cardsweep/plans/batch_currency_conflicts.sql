-- Keys whose import records carry more than one currency (trimmed, upper-cased).
SELECT issuer_client_id, subprogram_id,
       CAST(count(DISTINCT upper(trim(bin_currency))) AS BIGINT) AS currency_count,
       list_sort(list_distinct(list(upper(trim(bin_currency))))) AS currencies,
       CAST(count(*) AS BIGINT) AS record_count
FROM profile_records
WHERE issuer_client_id IS NOT NULL AND subprogram_id IS NOT NULL
GROUP BY issuer_client_id, subprogram_id
HAVING count(DISTINCT upper(trim(bin_currency))) > 1
