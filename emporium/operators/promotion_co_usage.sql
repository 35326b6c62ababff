-- Promotion pairs applied together on the same live order: how often and their combined discount.
WITH o AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_status <> 'cancelled'),
a AS (
  SELECT op.order_id, op.promo_id, SUM(op.discount_amount_applied) AS d
  FROM (SELECT DISTINCT * FROM order_promotions) op JOIN o ON o.order_id = op.order_id
  GROUP BY 1, 2
)
SELECT x.promo_id AS promo_a, y.promo_id AS promo_b, CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(x.d + y.d) AS DECIMAL(38,2)) AS discount
FROM a x JOIN a y ON x.order_id = y.order_id AND x.promo_id < y.promo_id
GROUP BY 1, 2
