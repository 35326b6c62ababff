-- What each eligible promotion would take off its order before any cap.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
e AS (
  SELECT o.order_id, p.promo_id, p.promo_type,
         CASE p.promo_type WHEN 'percent' THEN o.order_subtotal * p.promo_value / 100.0
                           WHEN 'fixed' THEN p.promo_value
                           WHEN 'free_shipping' THEN o.shipping_fee END AS q,
         CAST(o.order_subtotal * p.promo_value AS DECIMAL(38,4)) AS sv
  FROM o JOIN promotions p ON p.store_id = o.store_id
  WHERE o.order_datetime >= CAST(p.start_date AS TIMESTAMP)
    AND o.order_datetime <= CAST(p.end_date AS TIMESTAMP)
    AND o.order_subtotal >= p.min_spend
)
SELECT order_id, promo_id, promo_type,
       CASE promo_type
         WHEN 'percent' THEN CAST(greatest(sign(sv) * ((2 * abs(CAST(sv * 10000 AS HUGEINT)) + 10000) // 20000), 0) AS DECIMAL(38,0)) * 0.01
         WHEN 'fixed' THEN CAST(round(greatest(q, 0), 2) AS DECIMAL(38,2))
         WHEN 'free_shipping' THEN CAST(round(greatest(q, 0), 2) AS DECIMAL(38,2))
       END AS quoted_discount
FROM e
