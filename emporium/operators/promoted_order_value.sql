-- Live orders with and without a promotion: count and exact mean order total.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
op AS (SELECT DISTINCT order_id FROM order_promotions),
f AS (
  SELECT o.order_id, o.order_total, CASE WHEN op.order_id IS NULL THEN 0 ELSE 1 END AS used
  FROM o LEFT JOIN op ON op.order_id = o.order_id
  WHERE o.order_status <> 'cancelled'
),
a AS (SELECT used, COUNT(*) AS n, CAST(SUM(order_total) * 100 AS HUGEINT) AS v FROM f GROUP BY used)
SELECT CAST(used AS INTEGER) AS used_any_promo, CAST(n AS BIGINT) AS orders,
       CAST(sign(v) * ((2 * abs(v) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS avg_order_value
FROM a
