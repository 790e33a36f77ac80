-- Accounting export for report month March 2021 (run date 2021-05-15):
-- invoices and credit memos summed per document, vendor and currency code.
WITH base AS (
    SELECT s.*, r.account_id, r.vendor_code
    FROM report_summaries s
    JOIN report_configs r ON r.report_id = s.report_id AND r.active AND NOT r.deleted
    JOIN billing_accounts a ON a.account_id = r.account_id
    WHERE s.month_year = 32021
), lines AS (
    SELECT CASE WHEN current_month_breakage > 0 THEN 'INVOICE' ELSE 'CREDIT MEMO' END AS type,
           '03312021' || ' ' || account_id || ' ' || currency AS doc_number,
           upper(vendor_code) AS vendor_id,
           CASE upper(trim(currency))
               WHEN 'USD' THEN 'Z-US$' WHEN 'CAD' THEN 'Z-C$' WHEN 'GBP' THEN 'Z-UK'
               WHEN 'EUR' THEN 'Z-EURO' WHEN 'AUD' THEN 'Z-AUD' WHEN 'HKD' THEN 'Z-HKD'
               WHEN 'JPY' THEN 'Z-JPY' WHEN 'ZAR' THEN 'Z-SA' WHEN 'INR' THEN 'Z-INR'
               ELSE '' END AS currency_code,
           abs(current_month_breakage) AS amount
    FROM base
    WHERE current_month_breakage <> 0
)
SELECT type, doc_number, '03312021' AS doc_date, doc_number AS description, vendor_id,
       'BEST WAY' AS shipping_method, CAST(sum(amount) AS DECIMAL(19, 4)) AS purchases, currency_code
FROM lines
GROUP BY type, doc_number, vendor_id, currency_code
