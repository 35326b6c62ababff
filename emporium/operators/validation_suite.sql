-- The eleven post-load checks in one result: row counts per table and one count per check.
SELECT 'table_row_counts' AS check_name, 'Stores' AS item, CAST(COUNT(*) AS BIGINT) AS value FROM stores
UNION ALL SELECT 'table_row_counts' AS check_name, 'Customers' AS item, CAST(COUNT(*) AS BIGINT) AS value FROM customers
UNION ALL SELECT 'table_row_counts' AS check_name, 'Categories' AS item, CAST(COUNT(*) AS BIGINT) AS value FROM categories
UNION ALL SELECT 'table_row_counts' AS check_name, 'Products' AS item, CAST(COUNT(*) AS BIGINT) AS value FROM products
UNION ALL SELECT 'table_row_counts' AS check_name, 'Promotions' AS item, CAST(COUNT(*) AS BIGINT) AS value FROM promotions
UNION ALL SELECT 'table_row_counts' AS check_name, 'Orders' AS item, CAST(COUNT(*) AS BIGINT) AS value FROM shop_orders
UNION ALL SELECT 'table_row_counts' AS check_name, 'OrderItems' AS item, CAST(COUNT(*) AS BIGINT) AS value FROM order_items
UNION ALL SELECT 'table_row_counts' AS check_name, 'Payments' AS item, CAST(COUNT(*) AS BIGINT) AS value FROM payments
UNION ALL SELECT 'table_row_counts' AS check_name, 'OrderPromotions' AS item, CAST(COUNT(*) AS BIGINT) AS value FROM order_promotions
UNION ALL SELECT 'table_row_counts' AS check_name, 'Returns' AS item, CAST(COUNT(*) AS BIGINT) AS value FROM return_requests
UNION ALL SELECT 'table_row_counts' AS check_name, 'ReturnItems' AS item, CAST(COUNT(*) AS BIGINT) AS value FROM return_items
UNION ALL SELECT 'orphan_products_stores' AS check_name, CAST(NULL AS VARCHAR) AS item, (SELECT * FROM (SELECT CAST(COUNT(*) AS BIGINT) AS orphan_products_stores
FROM products c
WHERE NOT EXISTS (SELECT 1 FROM stores p WHERE p.store_id = c.store_id))) AS value
UNION ALL SELECT 'orphan_orders_customers' AS check_name, CAST(NULL AS VARCHAR) AS item, (SELECT * FROM (SELECT CAST(COUNT(*) AS BIGINT) AS orphan_orders_customers
FROM shop_orders c
WHERE NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id))) AS value
UNION ALL SELECT 'orphan_orders_stores' AS check_name, CAST(NULL AS VARCHAR) AS item, (SELECT * FROM (SELECT CAST(COUNT(*) AS BIGINT) AS orphan_orders_stores
FROM shop_orders c
WHERE NOT EXISTS (SELECT 1 FROM stores p WHERE p.store_id = c.store_id))) AS value
UNION ALL SELECT 'orphan_orderitems_orders' AS check_name, CAST(NULL AS VARCHAR) AS item, (SELECT * FROM (SELECT CAST(COUNT(*) AS BIGINT) AS orphan_orderitems_orders
FROM order_items c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id))) AS value
UNION ALL SELECT 'orphan_orderitems_products' AS check_name, CAST(NULL AS VARCHAR) AS item, (SELECT * FROM (SELECT CAST(COUNT(*) AS BIGINT) AS orphan_orderitems_products
FROM order_items c
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id))) AS value
UNION ALL SELECT 'orders_without_payment' AS check_name, CAST(NULL AS VARCHAR) AS item, (SELECT * FROM (SELECT CAST(COUNT(*) AS BIGINT) AS orders_without_payment
FROM shop_orders c
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.order_id = c.order_id))) AS value
UNION ALL SELECT 'duplicate_payment_order_ids' AS check_name, CAST(NULL AS VARCHAR) AS item, (SELECT * FROM (SELECT CAST(COUNT(*) - COUNT(DISTINCT order_id) AS BIGINT) AS duplicate_payment_order_ids FROM payments)) AS value
UNION ALL SELECT 'refund_total_mismatches' AS check_name, CAST(NULL AS VARCHAR) AS item, (SELECT * FROM (WITH h AS (SELECT DISTINCT return_id, refund_total FROM return_requests),
i AS (SELECT return_id, SUM(refund_amount) AS items FROM return_items GROUP BY return_id)
SELECT CAST(COUNT(*) AS BIGINT) AS refund_total_mismatches
FROM h LEFT JOIN i ON i.return_id = h.return_id
WHERE abs(h.refund_total - COALESCE(i.items, 0)) > 0.01)) AS value
UNION ALL SELECT 'refunds_exceeding_amount_paid' AS check_name, CAST(NULL AS VARCHAR) AS item, (SELECT * FROM (SELECT CAST(COUNT(*) AS BIGINT) AS refunds_exceeding_amount_paid
FROM return_requests r JOIN payments p ON p.order_id = r.order_id
WHERE r.refund_total > p.amount_paid)) AS value
UNION ALL SELECT 'duplicate_customer_emails' AS check_name, CAST(NULL AS VARCHAR) AS item, (SELECT * FROM (SELECT CAST(COUNT(*) - COUNT(DISTINCT email) AS BIGINT) AS duplicate_customer_emails FROM customers)) AS value
