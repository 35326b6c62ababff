-- Rows read, loaded and rejected per table when parents settle first and rejections cascade.
WITH d_stores AS (SELECT DISTINCT * FROM stores),
l_stores AS (SELECT * FROM d_stores d WHERE store_id IS NOT NULL
    AND store_name IS NOT NULL
    AND plan_type IS NOT NULL
    AND signup_date IS NOT NULL
    AND store_status IS NOT NULL
    AND (SELECT COUNT(*) FROM d_stores x WHERE x.store_id = d.store_id) = 1),
d_customers AS (SELECT DISTINCT * FROM customers),
l_customers AS (SELECT * FROM d_customers d WHERE customer_id IS NOT NULL
    AND first_name IS NOT NULL
    AND last_name IS NOT NULL
    AND email IS NOT NULL
    AND signup_date IS NOT NULL
    AND marketing_opt_in IS NOT NULL
    AND (SELECT COUNT(*) FROM d_customers x WHERE x.customer_id = d.customer_id) = 1
    AND (SELECT COUNT(*) FROM d_customers x WHERE x.email = d.email) = 1),
d_categories AS (SELECT DISTINCT * FROM categories),
l_categories AS (SELECT * FROM d_categories d WHERE category_id IS NOT NULL
    AND category_name IS NOT NULL
    AND (SELECT COUNT(*) FROM d_categories x WHERE x.category_id = d.category_id) = 1
    AND (SELECT COUNT(*) FROM d_categories x WHERE x.category_name = d.category_name) = 1),
d_products AS (SELECT DISTINCT * FROM products),
l_products AS (SELECT * FROM d_products d WHERE product_id IS NOT NULL
    AND store_id IS NOT NULL
    AND category_id IS NOT NULL
    AND product_name IS NOT NULL
    AND unit_price IS NOT NULL
    AND unit_cost IS NOT NULL
    AND is_active IS NOT NULL
    AND created_date IS NOT NULL
    AND unit_price >= 0
    AND unit_cost >= 0
    AND (SELECT COUNT(*) FROM d_products x WHERE x.product_id = d.product_id) = 1
    AND EXISTS (SELECT 1 FROM l_stores p WHERE p.store_id = d.store_id)
    AND EXISTS (SELECT 1 FROM l_categories p WHERE p.category_id = d.category_id)),
d_promotions AS (SELECT DISTINCT * FROM promotions),
l_promotions AS (SELECT * FROM d_promotions d WHERE promo_id IS NOT NULL
    AND store_id IS NOT NULL
    AND promo_code IS NOT NULL
    AND promo_type IS NOT NULL
    AND promo_value IS NOT NULL
    AND min_spend IS NOT NULL
    AND start_date IS NOT NULL
    AND end_date IS NOT NULL
    AND promo_status IS NOT NULL
    AND promo_value >= 0
    AND min_spend >= 0
    AND (SELECT COUNT(*) FROM d_promotions x WHERE x.promo_id = d.promo_id) = 1
    AND (SELECT COUNT(*) FROM d_promotions x WHERE x.promo_code = d.promo_code) = 1
    AND EXISTS (SELECT 1 FROM l_stores p WHERE p.store_id = d.store_id)),
d_shop_orders AS (SELECT DISTINCT * FROM shop_orders),
l_shop_orders AS (SELECT * FROM d_shop_orders d WHERE order_id IS NOT NULL
    AND store_id IS NOT NULL
    AND customer_id IS NOT NULL
    AND order_datetime IS NOT NULL
    AND order_status IS NOT NULL
    AND shipping_fee IS NOT NULL
    AND tax_amount IS NOT NULL
    AND order_subtotal IS NOT NULL
    AND discount_total IS NOT NULL
    AND order_total IS NOT NULL
    AND shipping_fee >= 0
    AND tax_amount >= 0
    AND order_subtotal >= 0
    AND discount_total >= 0
    AND order_total >= 0
    AND (SELECT COUNT(*) FROM d_shop_orders x WHERE x.order_id = d.order_id) = 1
    AND EXISTS (SELECT 1 FROM l_stores p WHERE p.store_id = d.store_id)
    AND EXISTS (SELECT 1 FROM l_customers p WHERE p.customer_id = d.customer_id)),
d_order_items AS (SELECT DISTINCT * FROM order_items),
l_order_items AS (SELECT * FROM d_order_items d WHERE order_item_id IS NOT NULL
    AND order_id IS NOT NULL
    AND product_id IS NOT NULL
    AND quantity IS NOT NULL
    AND unit_price_at_purchase IS NOT NULL
    AND line_subtotal IS NOT NULL
    AND line_discount IS NOT NULL
    AND line_total IS NOT NULL
    AND quantity > 0
    AND unit_price_at_purchase >= 0
    AND line_subtotal >= 0
    AND line_discount >= 0
    AND line_total >= 0
    AND (SELECT COUNT(*) FROM d_order_items x WHERE x.order_item_id = d.order_item_id) = 1
    AND EXISTS (SELECT 1 FROM l_shop_orders p WHERE p.order_id = d.order_id)
    AND EXISTS (SELECT 1 FROM l_products p WHERE p.product_id = d.product_id)),
d_payments AS (SELECT DISTINCT * FROM payments),
l_payments AS (SELECT * FROM d_payments d WHERE payment_id IS NOT NULL
    AND order_id IS NOT NULL
    AND payment_datetime IS NOT NULL
    AND payment_method IS NOT NULL
    AND payment_status IS NOT NULL
    AND amount_paid IS NOT NULL
    AND currency IS NOT NULL
    AND amount_paid >= 0
    AND (SELECT COUNT(*) FROM d_payments x WHERE x.payment_id = d.payment_id) = 1
    AND (SELECT COUNT(*) FROM d_payments x WHERE x.order_id = d.order_id) = 1
    AND EXISTS (SELECT 1 FROM l_shop_orders p WHERE p.order_id = d.order_id)),
d_order_promotions AS (SELECT DISTINCT * FROM order_promotions),
l_order_promotions AS (SELECT * FROM d_order_promotions d WHERE order_promo_id IS NOT NULL
    AND order_id IS NOT NULL
    AND promo_id IS NOT NULL
    AND discount_amount_applied IS NOT NULL
    AND applied_datetime IS NOT NULL
    AND discount_amount_applied >= 0
    AND (SELECT COUNT(*) FROM d_order_promotions x WHERE x.order_promo_id = d.order_promo_id) = 1
    AND (SELECT COUNT(*) FROM d_order_promotions x WHERE x.order_id = d.order_id AND x.promo_id = d.promo_id) = 1
    AND EXISTS (SELECT 1 FROM l_shop_orders p WHERE p.order_id = d.order_id)
    AND EXISTS (SELECT 1 FROM l_promotions p WHERE p.promo_id = d.promo_id)),
d_return_requests AS (SELECT DISTINCT * FROM return_requests),
l_return_requests AS (SELECT * FROM d_return_requests d WHERE return_id IS NOT NULL
    AND order_id IS NOT NULL
    AND customer_id IS NOT NULL
    AND return_request_date IS NOT NULL
    AND return_status IS NOT NULL
    AND return_reason_group IS NOT NULL
    AND refund_total IS NOT NULL
    AND refund_total >= 0
    AND (SELECT COUNT(*) FROM d_return_requests x WHERE x.return_id = d.return_id) = 1
    AND EXISTS (SELECT 1 FROM l_shop_orders p WHERE p.order_id = d.order_id)
    AND EXISTS (SELECT 1 FROM l_customers p WHERE p.customer_id = d.customer_id)),
d_return_items AS (SELECT DISTINCT * FROM return_items),
l_return_items AS (SELECT * FROM d_return_items d WHERE return_item_id IS NOT NULL
    AND return_id IS NOT NULL
    AND order_item_id IS NOT NULL
    AND return_quantity IS NOT NULL
    AND refund_amount IS NOT NULL
    AND return_quantity > 0
    AND refund_amount >= 0
    AND (SELECT COUNT(*) FROM d_return_items x WHERE x.return_item_id = d.return_item_id) = 1
    AND EXISTS (SELECT 1 FROM l_return_requests p WHERE p.return_id = d.return_id)
    AND EXISTS (SELECT 1 FROM l_order_items p WHERE p.order_item_id = d.order_item_id))
SELECT 'stores' AS table_name, CAST((SELECT COUNT(*) FROM stores) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM l_stores) AS BIGINT) AS rows_loaded, CAST((SELECT COUNT(*) FROM d_stores) - (SELECT COUNT(*) FROM l_stores) AS BIGINT) AS rows_rejected
UNION ALL SELECT 'customers' AS table_name, CAST((SELECT COUNT(*) FROM customers) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM l_customers) AS BIGINT) AS rows_loaded, CAST((SELECT COUNT(*) FROM d_customers) - (SELECT COUNT(*) FROM l_customers) AS BIGINT) AS rows_rejected
UNION ALL SELECT 'categories' AS table_name, CAST((SELECT COUNT(*) FROM categories) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM l_categories) AS BIGINT) AS rows_loaded, CAST((SELECT COUNT(*) FROM d_categories) - (SELECT COUNT(*) FROM l_categories) AS BIGINT) AS rows_rejected
UNION ALL SELECT 'products' AS table_name, CAST((SELECT COUNT(*) FROM products) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM l_products) AS BIGINT) AS rows_loaded, CAST((SELECT COUNT(*) FROM d_products) - (SELECT COUNT(*) FROM l_products) AS BIGINT) AS rows_rejected
UNION ALL SELECT 'promotions' AS table_name, CAST((SELECT COUNT(*) FROM promotions) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM l_promotions) AS BIGINT) AS rows_loaded, CAST((SELECT COUNT(*) FROM d_promotions) - (SELECT COUNT(*) FROM l_promotions) AS BIGINT) AS rows_rejected
UNION ALL SELECT 'shop_orders' AS table_name, CAST((SELECT COUNT(*) FROM shop_orders) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM l_shop_orders) AS BIGINT) AS rows_loaded, CAST((SELECT COUNT(*) FROM d_shop_orders) - (SELECT COUNT(*) FROM l_shop_orders) AS BIGINT) AS rows_rejected
UNION ALL SELECT 'order_items' AS table_name, CAST((SELECT COUNT(*) FROM order_items) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM l_order_items) AS BIGINT) AS rows_loaded, CAST((SELECT COUNT(*) FROM d_order_items) - (SELECT COUNT(*) FROM l_order_items) AS BIGINT) AS rows_rejected
UNION ALL SELECT 'payments' AS table_name, CAST((SELECT COUNT(*) FROM payments) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM l_payments) AS BIGINT) AS rows_loaded, CAST((SELECT COUNT(*) FROM d_payments) - (SELECT COUNT(*) FROM l_payments) AS BIGINT) AS rows_rejected
UNION ALL SELECT 'order_promotions' AS table_name, CAST((SELECT COUNT(*) FROM order_promotions) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM l_order_promotions) AS BIGINT) AS rows_loaded, CAST((SELECT COUNT(*) FROM d_order_promotions) - (SELECT COUNT(*) FROM l_order_promotions) AS BIGINT) AS rows_rejected
UNION ALL SELECT 'return_requests' AS table_name, CAST((SELECT COUNT(*) FROM return_requests) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM l_return_requests) AS BIGINT) AS rows_loaded, CAST((SELECT COUNT(*) FROM d_return_requests) - (SELECT COUNT(*) FROM l_return_requests) AS BIGINT) AS rows_rejected
UNION ALL SELECT 'return_items' AS table_name, CAST((SELECT COUNT(*) FROM return_items) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM l_return_items) AS BIGINT) AS rows_loaded, CAST((SELECT COUNT(*) FROM d_return_items) - (SELECT COUNT(*) FROM l_return_items) AS BIGINT) AS rows_rejected
