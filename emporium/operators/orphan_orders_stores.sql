-- Stored shop_orders rows, copies included, whose store_id matches no stores row; NULL counts as unmatched.
SELECT CAST(COUNT(*) AS BIGINT) AS orphan_orders_stores
FROM shop_orders c
WHERE NOT EXISTS (SELECT 1 FROM stores p WHERE p.store_id = c.store_id)
