-- Balances of expired cards by the address of the holder's latest profile at expiry, or the card's own.
WITH cards AS (SELECT row_number() OVER () AS n, * FROM card_expirations),
currencies AS (
    SELECT TRY_CAST(trim(client_id) AS BIGINT) AS client_id, currency FROM program_clients
    WHERE TRY_CAST(trim(client_id) AS BIGINT) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(trim(client_id) AS BIGINT)
                               ORDER BY TRY_CAST(trim(subprogram_id) AS BIGINT) NULLS LAST, currency DESC NULLS LAST) = 1),
profiles AS (
    SELECT c.n, p.state, p.country_code
    FROM cards c JOIN profile_records p ON p.proxy_number = c.card_proxy AND p.changed_at <= c.expires_at
    QUALIFY row_number() OVER (PARTITION BY c.n ORDER BY p.changed_at DESC, p.record_id DESC) = 1)
SELECT c.month_year, k.currency,
       nullif(upper(trim(CASE WHEN p.n IS NULL THEN c.country_code ELSE p.country_code END)), '') AS country_code,
       nullif(upper(trim(CASE WHEN p.n IS NULL THEN c.state ELSE p.state END)), '') AS state,
       count(*) AS cards, count(p.n) AS registered_cards, CAST(sum(c.breakage) AS DECIMAL(19, 4)) AS unclaimed
FROM cards c LEFT JOIN profiles p USING (n) LEFT JOIN currencies k ON k.client_id = c.client_id
GROUP BY ALL
