-- Surplus rows on every primary and unique key, skipping rows with a NULL key part.
SELECT 'stores' AS table_name, 'store_id' AS rule, CAST((SELECT COUNT(*) FROM stores WHERE store_id IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT store_id FROM stores WHERE store_id IS NOT NULL)) AS BIGINT) AS violations
UNION ALL SELECT 'customers' AS table_name, 'customer_id' AS rule, CAST((SELECT COUNT(*) FROM customers WHERE customer_id IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS BIGINT) AS violations
UNION ALL SELECT 'customers' AS table_name, 'email' AS rule, CAST((SELECT COUNT(*) FROM customers WHERE email IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT email FROM customers WHERE email IS NOT NULL)) AS BIGINT) AS violations
UNION ALL SELECT 'categories' AS table_name, 'category_id' AS rule, CAST((SELECT COUNT(*) FROM categories WHERE category_id IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT category_id FROM categories WHERE category_id IS NOT NULL)) AS BIGINT) AS violations
UNION ALL SELECT 'categories' AS table_name, 'category_name' AS rule, CAST((SELECT COUNT(*) FROM categories WHERE category_name IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT category_name FROM categories WHERE category_name IS NOT NULL)) AS BIGINT) AS violations
UNION ALL SELECT 'products' AS table_name, 'product_id' AS rule, CAST((SELECT COUNT(*) FROM products WHERE product_id IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL)) AS BIGINT) AS violations
UNION ALL SELECT 'promotions' AS table_name, 'promo_id' AS rule, CAST((SELECT COUNT(*) FROM promotions WHERE promo_id IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT promo_id FROM promotions WHERE promo_id IS NOT NULL)) AS BIGINT) AS violations
UNION ALL SELECT 'promotions' AS table_name, 'promo_code' AS rule, CAST((SELECT COUNT(*) FROM promotions WHERE promo_code IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT promo_code FROM promotions WHERE promo_code IS NOT NULL)) AS BIGINT) AS violations
UNION ALL SELECT 'shop_orders' AS table_name, 'order_id' AS rule, CAST((SELECT COUNT(*) FROM shop_orders WHERE order_id IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS BIGINT) AS violations
UNION ALL SELECT 'order_items' AS table_name, 'order_item_id' AS rule, CAST((SELECT COUNT(*) FROM order_items WHERE order_item_id IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT order_item_id FROM order_items WHERE order_item_id IS NOT NULL)) AS BIGINT) AS violations
UNION ALL SELECT 'payments' AS table_name, 'payment_id' AS rule, CAST((SELECT COUNT(*) FROM payments WHERE payment_id IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT payment_id FROM payments WHERE payment_id IS NOT NULL)) AS BIGINT) AS violations
UNION ALL SELECT 'payments' AS table_name, 'order_id' AS rule, CAST((SELECT COUNT(*) FROM payments WHERE order_id IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT order_id FROM payments WHERE order_id IS NOT NULL)) AS BIGINT) AS violations
UNION ALL SELECT 'order_promotions' AS table_name, 'order_promo_id' AS rule, CAST((SELECT COUNT(*) FROM order_promotions WHERE order_promo_id IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT order_promo_id FROM order_promotions WHERE order_promo_id IS NOT NULL)) AS BIGINT) AS violations
UNION ALL SELECT 'order_promotions' AS table_name, 'order_id,promo_id' AS rule, CAST((SELECT COUNT(*) FROM order_promotions WHERE order_id IS NOT NULL AND promo_id IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT order_id, promo_id FROM order_promotions WHERE order_id IS NOT NULL AND promo_id IS NOT NULL)) AS BIGINT) AS violations
UNION ALL SELECT 'return_requests' AS table_name, 'return_id' AS rule, CAST((SELECT COUNT(*) FROM return_requests WHERE return_id IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT return_id FROM return_requests WHERE return_id IS NOT NULL)) AS BIGINT) AS violations
UNION ALL SELECT 'return_items' AS table_name, 'return_item_id' AS rule, CAST((SELECT COUNT(*) FROM return_items WHERE return_item_id IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT return_item_id FROM return_items WHERE return_item_id IS NOT NULL)) AS BIGINT) AS violations
