-- NULL count of every required column, zeros included.
SELECT 'stores' AS table_name, 'store_id' AS rule, CAST(COUNT(*) FILTER (WHERE store_id IS NULL) AS BIGINT) AS violations FROM stores
UNION ALL SELECT 'stores' AS table_name, 'store_name' AS rule, CAST(COUNT(*) FILTER (WHERE store_name IS NULL) AS BIGINT) AS violations FROM stores
UNION ALL SELECT 'stores' AS table_name, 'plan_type' AS rule, CAST(COUNT(*) FILTER (WHERE plan_type IS NULL) AS BIGINT) AS violations FROM stores
UNION ALL SELECT 'stores' AS table_name, 'signup_date' AS rule, CAST(COUNT(*) FILTER (WHERE signup_date IS NULL) AS BIGINT) AS violations FROM stores
UNION ALL SELECT 'stores' AS table_name, 'store_status' AS rule, CAST(COUNT(*) FILTER (WHERE store_status IS NULL) AS BIGINT) AS violations FROM stores
UNION ALL SELECT 'customers' AS table_name, 'customer_id' AS rule, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations FROM customers
UNION ALL SELECT 'customers' AS table_name, 'first_name' AS rule, CAST(COUNT(*) FILTER (WHERE first_name IS NULL) AS BIGINT) AS violations FROM customers
UNION ALL SELECT 'customers' AS table_name, 'last_name' AS rule, CAST(COUNT(*) FILTER (WHERE last_name IS NULL) AS BIGINT) AS violations FROM customers
UNION ALL SELECT 'customers' AS table_name, 'email' AS rule, CAST(COUNT(*) FILTER (WHERE email IS NULL) AS BIGINT) AS violations FROM customers
UNION ALL SELECT 'customers' AS table_name, 'signup_date' AS rule, CAST(COUNT(*) FILTER (WHERE signup_date IS NULL) AS BIGINT) AS violations FROM customers
UNION ALL SELECT 'customers' AS table_name, 'marketing_opt_in' AS rule, CAST(COUNT(*) FILTER (WHERE marketing_opt_in IS NULL) AS BIGINT) AS violations FROM customers
UNION ALL SELECT 'categories' AS table_name, 'category_id' AS rule, CAST(COUNT(*) FILTER (WHERE category_id IS NULL) AS BIGINT) AS violations FROM categories
UNION ALL SELECT 'categories' AS table_name, 'category_name' AS rule, CAST(COUNT(*) FILTER (WHERE category_name IS NULL) AS BIGINT) AS violations FROM categories
UNION ALL SELECT 'products' AS table_name, 'product_id' AS rule, CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS violations FROM products
UNION ALL SELECT 'products' AS table_name, 'store_id' AS rule, CAST(COUNT(*) FILTER (WHERE store_id IS NULL) AS BIGINT) AS violations FROM products
UNION ALL SELECT 'products' AS table_name, 'category_id' AS rule, CAST(COUNT(*) FILTER (WHERE category_id IS NULL) AS BIGINT) AS violations FROM products
UNION ALL SELECT 'products' AS table_name, 'product_name' AS rule, CAST(COUNT(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS violations FROM products
UNION ALL SELECT 'products' AS table_name, 'unit_price' AS rule, CAST(COUNT(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS violations FROM products
UNION ALL SELECT 'products' AS table_name, 'unit_cost' AS rule, CAST(COUNT(*) FILTER (WHERE unit_cost IS NULL) AS BIGINT) AS violations FROM products
UNION ALL SELECT 'products' AS table_name, 'is_active' AS rule, CAST(COUNT(*) FILTER (WHERE is_active IS NULL) AS BIGINT) AS violations FROM products
UNION ALL SELECT 'products' AS table_name, 'created_date' AS rule, CAST(COUNT(*) FILTER (WHERE created_date IS NULL) AS BIGINT) AS violations FROM products
UNION ALL SELECT 'promotions' AS table_name, 'promo_id' AS rule, CAST(COUNT(*) FILTER (WHERE promo_id IS NULL) AS BIGINT) AS violations FROM promotions
UNION ALL SELECT 'promotions' AS table_name, 'store_id' AS rule, CAST(COUNT(*) FILTER (WHERE store_id IS NULL) AS BIGINT) AS violations FROM promotions
UNION ALL SELECT 'promotions' AS table_name, 'promo_code' AS rule, CAST(COUNT(*) FILTER (WHERE promo_code IS NULL) AS BIGINT) AS violations FROM promotions
UNION ALL SELECT 'promotions' AS table_name, 'promo_type' AS rule, CAST(COUNT(*) FILTER (WHERE promo_type IS NULL) AS BIGINT) AS violations FROM promotions
UNION ALL SELECT 'promotions' AS table_name, 'promo_value' AS rule, CAST(COUNT(*) FILTER (WHERE promo_value IS NULL) AS BIGINT) AS violations FROM promotions
UNION ALL SELECT 'promotions' AS table_name, 'min_spend' AS rule, CAST(COUNT(*) FILTER (WHERE min_spend IS NULL) AS BIGINT) AS violations FROM promotions
UNION ALL SELECT 'promotions' AS table_name, 'start_date' AS rule, CAST(COUNT(*) FILTER (WHERE start_date IS NULL) AS BIGINT) AS violations FROM promotions
UNION ALL SELECT 'promotions' AS table_name, 'end_date' AS rule, CAST(COUNT(*) FILTER (WHERE end_date IS NULL) AS BIGINT) AS violations FROM promotions
UNION ALL SELECT 'promotions' AS table_name, 'promo_status' AS rule, CAST(COUNT(*) FILTER (WHERE promo_status IS NULL) AS BIGINT) AS violations FROM promotions
UNION ALL SELECT 'shop_orders' AS table_name, 'order_id' AS rule, CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS violations FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'store_id' AS rule, CAST(COUNT(*) FILTER (WHERE store_id IS NULL) AS BIGINT) AS violations FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'customer_id' AS rule, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'order_datetime' AS rule, CAST(COUNT(*) FILTER (WHERE order_datetime IS NULL) AS BIGINT) AS violations FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'order_status' AS rule, CAST(COUNT(*) FILTER (WHERE order_status IS NULL) AS BIGINT) AS violations FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'shipping_fee' AS rule, CAST(COUNT(*) FILTER (WHERE shipping_fee IS NULL) AS BIGINT) AS violations FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'tax_amount' AS rule, CAST(COUNT(*) FILTER (WHERE tax_amount IS NULL) AS BIGINT) AS violations FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'order_subtotal' AS rule, CAST(COUNT(*) FILTER (WHERE order_subtotal IS NULL) AS BIGINT) AS violations FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'discount_total' AS rule, CAST(COUNT(*) FILTER (WHERE discount_total IS NULL) AS BIGINT) AS violations FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'order_total' AS rule, CAST(COUNT(*) FILTER (WHERE order_total IS NULL) AS BIGINT) AS violations FROM shop_orders
UNION ALL SELECT 'order_items' AS table_name, 'order_item_id' AS rule, CAST(COUNT(*) FILTER (WHERE order_item_id IS NULL) AS BIGINT) AS violations FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'order_id' AS rule, CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS violations FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'product_id' AS rule, CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS violations FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'quantity' AS rule, CAST(COUNT(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS violations FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'unit_price_at_purchase' AS rule, CAST(COUNT(*) FILTER (WHERE unit_price_at_purchase IS NULL) AS BIGINT) AS violations FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'line_subtotal' AS rule, CAST(COUNT(*) FILTER (WHERE line_subtotal IS NULL) AS BIGINT) AS violations FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'line_discount' AS rule, CAST(COUNT(*) FILTER (WHERE line_discount IS NULL) AS BIGINT) AS violations FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'line_total' AS rule, CAST(COUNT(*) FILTER (WHERE line_total IS NULL) AS BIGINT) AS violations FROM order_items
UNION ALL SELECT 'payments' AS table_name, 'payment_id' AS rule, CAST(COUNT(*) FILTER (WHERE payment_id IS NULL) AS BIGINT) AS violations FROM payments
UNION ALL SELECT 'payments' AS table_name, 'order_id' AS rule, CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS violations FROM payments
UNION ALL SELECT 'payments' AS table_name, 'payment_datetime' AS rule, CAST(COUNT(*) FILTER (WHERE payment_datetime IS NULL) AS BIGINT) AS violations FROM payments
UNION ALL SELECT 'payments' AS table_name, 'payment_method' AS rule, CAST(COUNT(*) FILTER (WHERE payment_method IS NULL) AS BIGINT) AS violations FROM payments
UNION ALL SELECT 'payments' AS table_name, 'payment_status' AS rule, CAST(COUNT(*) FILTER (WHERE payment_status IS NULL) AS BIGINT) AS violations FROM payments
UNION ALL SELECT 'payments' AS table_name, 'amount_paid' AS rule, CAST(COUNT(*) FILTER (WHERE amount_paid IS NULL) AS BIGINT) AS violations FROM payments
UNION ALL SELECT 'payments' AS table_name, 'currency' AS rule, CAST(COUNT(*) FILTER (WHERE currency IS NULL) AS BIGINT) AS violations FROM payments
UNION ALL SELECT 'order_promotions' AS table_name, 'order_promo_id' AS rule, CAST(COUNT(*) FILTER (WHERE order_promo_id IS NULL) AS BIGINT) AS violations FROM order_promotions
UNION ALL SELECT 'order_promotions' AS table_name, 'order_id' AS rule, CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS violations FROM order_promotions
UNION ALL SELECT 'order_promotions' AS table_name, 'promo_id' AS rule, CAST(COUNT(*) FILTER (WHERE promo_id IS NULL) AS BIGINT) AS violations FROM order_promotions
UNION ALL SELECT 'order_promotions' AS table_name, 'discount_amount_applied' AS rule, CAST(COUNT(*) FILTER (WHERE discount_amount_applied IS NULL) AS BIGINT) AS violations FROM order_promotions
UNION ALL SELECT 'order_promotions' AS table_name, 'applied_datetime' AS rule, CAST(COUNT(*) FILTER (WHERE applied_datetime IS NULL) AS BIGINT) AS violations FROM order_promotions
UNION ALL SELECT 'return_requests' AS table_name, 'return_id' AS rule, CAST(COUNT(*) FILTER (WHERE return_id IS NULL) AS BIGINT) AS violations FROM return_requests
UNION ALL SELECT 'return_requests' AS table_name, 'order_id' AS rule, CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS violations FROM return_requests
UNION ALL SELECT 'return_requests' AS table_name, 'customer_id' AS rule, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations FROM return_requests
UNION ALL SELECT 'return_requests' AS table_name, 'return_request_date' AS rule, CAST(COUNT(*) FILTER (WHERE return_request_date IS NULL) AS BIGINT) AS violations FROM return_requests
UNION ALL SELECT 'return_requests' AS table_name, 'return_status' AS rule, CAST(COUNT(*) FILTER (WHERE return_status IS NULL) AS BIGINT) AS violations FROM return_requests
UNION ALL SELECT 'return_requests' AS table_name, 'return_reason_group' AS rule, CAST(COUNT(*) FILTER (WHERE return_reason_group IS NULL) AS BIGINT) AS violations FROM return_requests
UNION ALL SELECT 'return_requests' AS table_name, 'refund_total' AS rule, CAST(COUNT(*) FILTER (WHERE refund_total IS NULL) AS BIGINT) AS violations FROM return_requests
UNION ALL SELECT 'return_items' AS table_name, 'return_item_id' AS rule, CAST(COUNT(*) FILTER (WHERE return_item_id IS NULL) AS BIGINT) AS violations FROM return_items
UNION ALL SELECT 'return_items' AS table_name, 'return_id' AS rule, CAST(COUNT(*) FILTER (WHERE return_id IS NULL) AS BIGINT) AS violations FROM return_items
UNION ALL SELECT 'return_items' AS table_name, 'order_item_id' AS rule, CAST(COUNT(*) FILTER (WHERE order_item_id IS NULL) AS BIGINT) AS violations FROM return_items
UNION ALL SELECT 'return_items' AS table_name, 'return_quantity' AS rule, CAST(COUNT(*) FILTER (WHERE return_quantity IS NULL) AS BIGINT) AS violations FROM return_items
UNION ALL SELECT 'return_items' AS table_name, 'refund_amount' AS rule, CAST(COUNT(*) FILTER (WHERE refund_amount IS NULL) AS BIGINT) AS violations FROM return_items
