-- Order and promotion pairs of one store, in window at the order time (midnight bounds) with minimum spend met.
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT DISTINCT o.order_id, p.promo_id
FROM o JOIN promotions p ON p.store_id = o.store_id
WHERE o.order_datetime >= CAST(p.start_date AS TIMESTAMP)
  AND o.order_datetime <= CAST(p.end_date AS TIMESTAMP)
  AND o.order_subtotal >= p.min_spend
