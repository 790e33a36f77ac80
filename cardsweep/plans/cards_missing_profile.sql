-- March 2021 cards whose proxy no profile record carries.
SELECT c.row_id, c.client_id, c.card_proxy
FROM card_expirations c
WHERE c.month_year = 32021
  AND NOT EXISTS (SELECT 1 FROM profile_records p WHERE p.proxy_number = c.card_proxy)
