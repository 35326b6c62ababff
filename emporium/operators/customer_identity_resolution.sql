-- Accounts linked by normalised email or by equal trimmed, lower-cased name and city; components by reachability.
WITH RECURSIVE c AS (SELECT DISTINCT * FROM customers),
k AS (
  SELECT customer_id AS node, 'e:' || lower(nfc_normalize(regexp_replace(email, '^\s+|\s+$', '', 'g'))) AS key FROM c WHERE email IS NOT NULL
  UNION
  SELECT customer_id, 'n:' || lower(regexp_replace(first_name, '^\s+|\s+$', '', 'g')) || chr(1) || lower(regexp_replace(last_name, '^\s+|\s+$', '', 'g'))
         || chr(1) || lower(regexp_replace(customer_city, '^\s+|\s+$', '', 'g'))
  FROM c WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND customer_city IS NOT NULL
),
e AS (SELECT DISTINCT a.node AS a, b.node AS b FROM k a JOIN k b ON a.key = b.key AND a.node <> b.node),
r(node, label) AS (
  SELECT customer_id, customer_id FROM c
  UNION
  SELECT e.b, r.label FROM r JOIN e ON e.a = r.node
),
m AS (SELECT node, MIN(label) AS cluster_id FROM r GROUP BY node)
SELECT node AS customer_id, cluster_id, CAST(COUNT(*) OVER (PARTITION BY cluster_id) AS BIGINT) AS cluster_size FROM m
