-- Stored row count of each table, copies included, under the project's labels.
SELECT 'Stores' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM stores
UNION ALL SELECT 'Customers', COUNT(*) FROM customers
UNION ALL SELECT 'Categories', COUNT(*) FROM categories
UNION ALL SELECT 'Products', COUNT(*) FROM products
UNION ALL SELECT 'Promotions', COUNT(*) FROM promotions
UNION ALL SELECT 'Orders', COUNT(*) FROM shop_orders
UNION ALL SELECT 'OrderItems', COUNT(*) FROM order_items
UNION ALL SELECT 'Payments', COUNT(*) FROM payments
UNION ALL SELECT 'OrderPromotions', COUNT(*) FROM order_promotions
UNION ALL SELECT 'Returns', COUNT(*) FROM return_requests
UNION ALL SELECT 'ReturnItems', COUNT(*) FROM return_items
