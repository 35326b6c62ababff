-- Per store: share of live order value from its ten biggest customers.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE order_status <> 'cancelled'),
t AS (SELECT store_id, SUM(order_total) AS v, COUNT(DISTINCT customer_id) AS c FROM o GROUP BY store_id),
s AS (SELECT store_id, customer_id, SUM(order_total) AS spend FROM o WHERE customer_id IS NOT NULL GROUP BY 1, 2),
k AS (
  SELECT store_id, SUM(spend) AS top FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY spend DESC, customer_id ASC) AS rk FROM s
  ) WHERE rk <= 10 GROUP BY store_id
),
j AS (SELECT t.*, COALESCE(k.top, 0) AS top, CAST(COALESCE(k.top, 0) * 100 AS HUGEINT) AS tn, CAST(t.v * 100 AS HUGEINT) AS vd
      FROM t LEFT JOIN k ON k.store_id = t.store_id)
SELECT store_id, CAST(c AS BIGINT) AS customers, CAST(v AS DECIMAL(38,2)) AS order_value, CAST(top AS DECIMAL(38,2)) AS top_customers_value,
       CASE WHEN vd = 0 THEN NULL ELSE CAST(sign(tn) * sign(vd) * ((2 * abs(tn) * 10000 + abs(vd)) // (2 * abs(vd))) AS DECIMAL(38,0)) * 0.01 END
         AS top_share_pct
FROM j
