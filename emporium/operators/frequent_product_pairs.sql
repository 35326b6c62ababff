-- Product pairs bought together in at least 50 live-order baskets, with support and confidence.
WITH o AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_status <> 'cancelled'),
b AS (SELECT DISTINCT li.order_id, li.product_id FROM order_items li JOIN o ON o.order_id = li.order_id WHERE li.product_id IS NOT NULL),
n AS (SELECT COUNT(DISTINCT order_id) AS baskets FROM b),
c AS (SELECT product_id, COUNT(*) AS k FROM b GROUP BY product_id),
p AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS t
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
  GROUP BY 1, 2 HAVING COUNT(*) >= 50
)
SELECT product_a, product_b, CAST(t AS BIGINT) AS orders_together, CAST(ca.k AS BIGINT) AS orders_a, CAST(cb.k AS BIGINT) AS orders_b,
       t / n.baskets AS support, t / ca.k AS confidence_a_to_b, t / cb.k AS confidence_b_to_a
FROM p JOIN c ca ON ca.product_id = p.product_a JOIN c cb ON cb.product_id = p.product_b, n
