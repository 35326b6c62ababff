-- Live orders by number of distinct lines, with their share of all live orders.
WITH o AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_status <> 'cancelled'),
li AS (SELECT order_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
s AS (SELECT CAST(COALESCE(li.n, 0) AS INTEGER) AS lines, COUNT(*) AS orders FROM o LEFT JOIN li ON li.order_id = o.order_id GROUP BY 1),
t AS (SELECT SUM(orders) AS total FROM s)
SELECT lines, CAST(orders AS BIGINT) AS orders,
       CAST((2 * CAST(orders AS HUGEINT) * 10000 + total) // (2 * total) AS DECIMAL(38,0)) * 0.01 AS share_pct
FROM s, t
