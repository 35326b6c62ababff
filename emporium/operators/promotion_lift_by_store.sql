-- Per store: mean live order value with and without a promotion, and the relative lift.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
pr AS (SELECT DISTINCT order_id FROM order_promotions),
a AS (
  SELECT o.store_id,
         COUNT(*) FILTER (WHERE pr.order_id IS NOT NULL) AS np,
         CAST(SUM(o.order_total) FILTER (WHERE pr.order_id IS NOT NULL) * 100 AS HUGEINT) AS sp,
         COUNT(*) FILTER (WHERE pr.order_id IS NULL) AS nl,
         CAST(SUM(o.order_total) FILTER (WHERE pr.order_id IS NULL) * 100 AS HUGEINT) AS sl
  FROM o LEFT JOIN pr ON pr.order_id = o.order_id
  WHERE o.order_status <> 'cancelled'
  GROUP BY o.store_id
),
b AS (SELECT *, sp * nl - sl * np AS ln, sl * np AS ld FROM a)
SELECT store_id, CAST(np AS BIGINT) AS promo_orders,
       CASE WHEN np = 0 THEN NULL ELSE CAST(sign(sp) * ((2 * abs(sp) + np) // (2 * np)) AS DECIMAL(38,0)) * 0.01 END AS promo_aov,
       CAST(nl AS BIGINT) AS plain_orders,
       CASE WHEN nl = 0 THEN NULL ELSE CAST(sign(sl) * ((2 * abs(sl) + nl) // (2 * nl)) AS DECIMAL(38,0)) * 0.01 END AS plain_aov,
       CASE WHEN np = 0 OR nl = 0 OR ld = 0 THEN NULL ELSE
         CAST(sign(ln) * sign(ld) * ((2 * abs(ln) * 10000 + abs(ld)) // (2 * abs(ld))) AS DECIMAL(38,0)) * 0.01 END AS lift_pct
FROM b
