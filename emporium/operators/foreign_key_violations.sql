-- Child rows whose non-NULL foreign key matches no parent row.
SELECT 'products' AS table_name, 'store_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations FROM products c WHERE c.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores p WHERE p.store_id = c.store_id)
UNION ALL SELECT 'products' AS table_name, 'category_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations FROM products c WHERE c.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM categories p WHERE p.category_id = c.category_id)
UNION ALL SELECT 'promotions' AS table_name, 'store_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations FROM promotions c WHERE c.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores p WHERE p.store_id = c.store_id)
UNION ALL SELECT 'shop_orders' AS table_name, 'store_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations FROM shop_orders c WHERE c.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores p WHERE p.store_id = c.store_id)
UNION ALL SELECT 'shop_orders' AS table_name, 'customer_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations FROM shop_orders c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)
UNION ALL SELECT 'order_items' AS table_name, 'order_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations FROM order_items c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)
UNION ALL SELECT 'order_items' AS table_name, 'product_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations FROM order_items c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)
UNION ALL SELECT 'payments' AS table_name, 'order_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations FROM payments c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)
UNION ALL SELECT 'order_promotions' AS table_name, 'order_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations FROM order_promotions c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)
UNION ALL SELECT 'order_promotions' AS table_name, 'promo_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations FROM order_promotions c WHERE c.promo_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM promotions p WHERE p.promo_id = c.promo_id)
UNION ALL SELECT 'return_requests' AS table_name, 'order_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations FROM return_requests c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)
UNION ALL SELECT 'return_requests' AS table_name, 'customer_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations FROM return_requests c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)
UNION ALL SELECT 'return_items' AS table_name, 'return_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations FROM return_items c WHERE c.return_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM return_requests p WHERE p.return_id = c.return_id)
UNION ALL SELECT 'return_items' AS table_name, 'order_item_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations FROM return_items c WHERE c.order_item_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_items p WHERE p.order_item_id = c.order_item_id)
