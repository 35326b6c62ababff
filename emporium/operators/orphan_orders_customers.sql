-- Stored shop_orders rows, copies included, whose customer_id matches no customers row; NULL counts as unmatched.
SELECT CAST(COUNT(*) AS BIGINT) AS orphan_orders_customers
FROM shop_orders c
WHERE NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)
