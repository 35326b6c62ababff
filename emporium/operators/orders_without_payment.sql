-- Stored shop_orders rows, copies included, whose order_id matches no payments row; NULL counts as unmatched.
SELECT CAST(COUNT(*) AS BIGINT) AS orders_without_payment
FROM shop_orders c
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.order_id = c.order_id)
