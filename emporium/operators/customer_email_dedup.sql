-- Normalised emails (trimmed, NFC, lower-cased) held by at least two accounts.
WITH e AS (
  SELECT DISTINCT customer_id, lower(nfc_normalize(regexp_replace(email, '^\s+|\s+$', '', 'g'))) AS normalized_email
  FROM customers WHERE email IS NOT NULL
)
SELECT normalized_email, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS accounts,
       list_sort(list(DISTINCT customer_id)) AS customer_ids, MIN(customer_id) AS keep_customer_id
FROM e GROUP BY normalized_email HAVING COUNT(DISTINCT customer_id) >= 2
