-- Stored order_items rows, copies included, whose order_id matches no shop_orders row; NULL counts as unmatched.
SELECT CAST(COUNT(*) AS BIGINT) AS orphan_orderitems_orders
FROM order_items c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)
