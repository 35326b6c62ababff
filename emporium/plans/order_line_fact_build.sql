-- One wide row per distinct line of an existing order, with its order, product, category, store and customer attributes.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
li AS (SELECT DISTINCT * FROM order_items)
SELECT li.order_item_id, li.order_id, CAST(date_trunc('month', o.order_datetime) AS DATE) AS order_month, o.order_datetime,
       o.order_status, o.store_id, s.store_name, o.customer_id, c.email, li.product_id, p.category_id, cat.category_name,
       li.quantity, li.line_total, p.unit_cost, CAST(li.quantity * p.unit_cost AS DECIMAL(38,2)) AS line_cost
FROM li JOIN o ON o.order_id = li.order_id
LEFT JOIN products p ON p.product_id = li.product_id
LEFT JOIN categories cat ON cat.category_id = p.category_id
LEFT JOIN stores s ON s.store_id = o.store_id
LEFT JOIN customers c ON c.customer_id = o.customer_id
