-- Every distinct stored row breaking a schema rule, with the sorted names of the rules it breaks.
SELECT table_name, row_key, broken_rules FROM (
  SELECT 'stores' AS table_name, CAST(d.store_id AS BIGINT) AS row_key,
  list_sort(list_distinct(list_filter([CASE WHEN d.store_id IS NULL THEN 'not_null:store_id' END,
    CASE WHEN d.store_name IS NULL THEN 'not_null:store_name' END,
    CASE WHEN d.plan_type IS NULL THEN 'not_null:plan_type' END,
    CASE WHEN d.signup_date IS NULL THEN 'not_null:signup_date' END,
    CASE WHEN d.store_status IS NULL THEN 'not_null:store_status' END,
    CASE WHEN d.store_id IS NOT NULL AND (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stores) d2 WHERE d2.store_id = d.store_id) > 1 THEN 'unique:store_id' END], lambda x: x IS NOT NULL))) AS broken_rules
  FROM (SELECT DISTINCT * FROM stores) d
) WHERE len(broken_rules) > 0
UNION ALL
SELECT table_name, row_key, broken_rules FROM (
  SELECT 'customers' AS table_name, CAST(d.customer_id AS BIGINT) AS row_key,
  list_sort(list_distinct(list_filter([CASE WHEN d.customer_id IS NULL THEN 'not_null:customer_id' END,
    CASE WHEN d.first_name IS NULL THEN 'not_null:first_name' END,
    CASE WHEN d.last_name IS NULL THEN 'not_null:last_name' END,
    CASE WHEN d.email IS NULL THEN 'not_null:email' END,
    CASE WHEN d.signup_date IS NULL THEN 'not_null:signup_date' END,
    CASE WHEN d.marketing_opt_in IS NULL THEN 'not_null:marketing_opt_in' END,
    CASE WHEN d.customer_id IS NOT NULL AND (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers) d2 WHERE d2.customer_id = d.customer_id) > 1 THEN 'unique:customer_id' END,
    CASE WHEN d.email IS NOT NULL AND (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers) d2 WHERE d2.email = d.email) > 1 THEN 'unique:email' END], lambda x: x IS NOT NULL))) AS broken_rules
  FROM (SELECT DISTINCT * FROM customers) d
) WHERE len(broken_rules) > 0
UNION ALL
SELECT table_name, row_key, broken_rules FROM (
  SELECT 'categories' AS table_name, CAST(d.category_id AS BIGINT) AS row_key,
  list_sort(list_distinct(list_filter([CASE WHEN d.category_id IS NULL THEN 'not_null:category_id' END,
    CASE WHEN d.category_name IS NULL THEN 'not_null:category_name' END,
    CASE WHEN d.category_id IS NOT NULL AND (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM categories) d2 WHERE d2.category_id = d.category_id) > 1 THEN 'unique:category_id' END,
    CASE WHEN d.category_name IS NOT NULL AND (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM categories) d2 WHERE d2.category_name = d.category_name) > 1 THEN 'unique:category_name' END], lambda x: x IS NOT NULL))) AS broken_rules
  FROM (SELECT DISTINCT * FROM categories) d
) WHERE len(broken_rules) > 0
UNION ALL
SELECT table_name, row_key, broken_rules FROM (
  SELECT 'products' AS table_name, CAST(d.product_id AS BIGINT) AS row_key,
  list_sort(list_distinct(list_filter([CASE WHEN d.product_id IS NULL THEN 'not_null:product_id' END,
    CASE WHEN d.store_id IS NULL THEN 'not_null:store_id' END,
    CASE WHEN d.category_id IS NULL THEN 'not_null:category_id' END,
    CASE WHEN d.product_name IS NULL THEN 'not_null:product_name' END,
    CASE WHEN d.unit_price IS NULL THEN 'not_null:unit_price' END,
    CASE WHEN d.unit_cost IS NULL THEN 'not_null:unit_cost' END,
    CASE WHEN d.is_active IS NULL THEN 'not_null:is_active' END,
    CASE WHEN d.created_date IS NULL THEN 'not_null:created_date' END,
    CASE WHEN d.unit_price < 0 THEN 'check:unit_price' END,
    CASE WHEN d.unit_cost < 0 THEN 'check:unit_cost' END,
    CASE WHEN d.product_id IS NOT NULL AND (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products) d2 WHERE d2.product_id = d.product_id) > 1 THEN 'unique:product_id' END,
    CASE WHEN d.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores p WHERE p.store_id = d.store_id) THEN 'foreign_key:store_id' END,
    CASE WHEN d.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM categories p WHERE p.category_id = d.category_id) THEN 'foreign_key:category_id' END], lambda x: x IS NOT NULL))) AS broken_rules
  FROM (SELECT DISTINCT * FROM products) d
) WHERE len(broken_rules) > 0
UNION ALL
SELECT table_name, row_key, broken_rules FROM (
  SELECT 'promotions' AS table_name, CAST(d.promo_id AS BIGINT) AS row_key,
  list_sort(list_distinct(list_filter([CASE WHEN d.promo_id IS NULL THEN 'not_null:promo_id' END,
    CASE WHEN d.store_id IS NULL THEN 'not_null:store_id' END,
    CASE WHEN d.promo_code IS NULL THEN 'not_null:promo_code' END,
    CASE WHEN d.promo_type IS NULL THEN 'not_null:promo_type' END,
    CASE WHEN d.promo_value IS NULL THEN 'not_null:promo_value' END,
    CASE WHEN d.min_spend IS NULL THEN 'not_null:min_spend' END,
    CASE WHEN d.start_date IS NULL THEN 'not_null:start_date' END,
    CASE WHEN d.end_date IS NULL THEN 'not_null:end_date' END,
    CASE WHEN d.promo_status IS NULL THEN 'not_null:promo_status' END,
    CASE WHEN d.promo_value < 0 THEN 'check:promo_value' END,
    CASE WHEN d.min_spend < 0 THEN 'check:min_spend' END,
    CASE WHEN d.promo_id IS NOT NULL AND (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM promotions) d2 WHERE d2.promo_id = d.promo_id) > 1 THEN 'unique:promo_id' END,
    CASE WHEN d.promo_code IS NOT NULL AND (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM promotions) d2 WHERE d2.promo_code = d.promo_code) > 1 THEN 'unique:promo_code' END,
    CASE WHEN d.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores p WHERE p.store_id = d.store_id) THEN 'foreign_key:store_id' END], lambda x: x IS NOT NULL))) AS broken_rules
  FROM (SELECT DISTINCT * FROM promotions) d
) WHERE len(broken_rules) > 0
UNION ALL
SELECT table_name, row_key, broken_rules FROM (
  SELECT 'shop_orders' AS table_name, CAST(d.order_id AS BIGINT) AS row_key,
  list_sort(list_distinct(list_filter([CASE WHEN d.order_id IS NULL THEN 'not_null:order_id' END,
    CASE WHEN d.store_id IS NULL THEN 'not_null:store_id' END,
    CASE WHEN d.customer_id IS NULL THEN 'not_null:customer_id' END,
    CASE WHEN d.order_datetime IS NULL THEN 'not_null:order_datetime' END,
    CASE WHEN d.order_status IS NULL THEN 'not_null:order_status' END,
    CASE WHEN d.shipping_fee IS NULL THEN 'not_null:shipping_fee' END,
    CASE WHEN d.tax_amount IS NULL THEN 'not_null:tax_amount' END,
    CASE WHEN d.order_subtotal IS NULL THEN 'not_null:order_subtotal' END,
    CASE WHEN d.discount_total IS NULL THEN 'not_null:discount_total' END,
    CASE WHEN d.order_total IS NULL THEN 'not_null:order_total' END,
    CASE WHEN d.shipping_fee < 0 THEN 'check:shipping_fee' END,
    CASE WHEN d.tax_amount < 0 THEN 'check:tax_amount' END,
    CASE WHEN d.order_subtotal < 0 THEN 'check:order_subtotal' END,
    CASE WHEN d.discount_total < 0 THEN 'check:discount_total' END,
    CASE WHEN d.order_total < 0 THEN 'check:order_total' END,
    CASE WHEN d.order_id IS NOT NULL AND (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders) d2 WHERE d2.order_id = d.order_id) > 1 THEN 'unique:order_id' END,
    CASE WHEN d.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores p WHERE p.store_id = d.store_id) THEN 'foreign_key:store_id' END,
    CASE WHEN d.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = d.customer_id) THEN 'foreign_key:customer_id' END], lambda x: x IS NOT NULL))) AS broken_rules
  FROM (SELECT DISTINCT * FROM shop_orders) d
) WHERE len(broken_rules) > 0
UNION ALL
SELECT table_name, row_key, broken_rules FROM (
  SELECT 'order_items' AS table_name, CAST(d.order_item_id AS BIGINT) AS row_key,
  list_sort(list_distinct(list_filter([CASE WHEN d.order_item_id IS NULL THEN 'not_null:order_item_id' END,
    CASE WHEN d.order_id IS NULL THEN 'not_null:order_id' END,
    CASE WHEN d.product_id IS NULL THEN 'not_null:product_id' END,
    CASE WHEN d.quantity IS NULL THEN 'not_null:quantity' END,
    CASE WHEN d.unit_price_at_purchase IS NULL THEN 'not_null:unit_price_at_purchase' END,
    CASE WHEN d.line_subtotal IS NULL THEN 'not_null:line_subtotal' END,
    CASE WHEN d.line_discount IS NULL THEN 'not_null:line_discount' END,
    CASE WHEN d.line_total IS NULL THEN 'not_null:line_total' END,
    CASE WHEN d.quantity <= 0 THEN 'check:quantity' END,
    CASE WHEN d.unit_price_at_purchase < 0 THEN 'check:unit_price_at_purchase' END,
    CASE WHEN d.line_subtotal < 0 THEN 'check:line_subtotal' END,
    CASE WHEN d.line_discount < 0 THEN 'check:line_discount' END,
    CASE WHEN d.line_total < 0 THEN 'check:line_total' END,
    CASE WHEN d.order_item_id IS NOT NULL AND (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items) d2 WHERE d2.order_item_id = d.order_item_id) > 1 THEN 'unique:order_item_id' END,
    CASE WHEN d.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = d.order_id) THEN 'foreign_key:order_id' END,
    CASE WHEN d.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = d.product_id) THEN 'foreign_key:product_id' END], lambda x: x IS NOT NULL))) AS broken_rules
  FROM (SELECT DISTINCT * FROM order_items) d
) WHERE len(broken_rules) > 0
UNION ALL
SELECT table_name, row_key, broken_rules FROM (
  SELECT 'payments' AS table_name, CAST(d.payment_id AS BIGINT) AS row_key,
  list_sort(list_distinct(list_filter([CASE WHEN d.payment_id IS NULL THEN 'not_null:payment_id' END,
    CASE WHEN d.order_id IS NULL THEN 'not_null:order_id' END,
    CASE WHEN d.payment_datetime IS NULL THEN 'not_null:payment_datetime' END,
    CASE WHEN d.payment_method IS NULL THEN 'not_null:payment_method' END,
    CASE WHEN d.payment_status IS NULL THEN 'not_null:payment_status' END,
    CASE WHEN d.amount_paid IS NULL THEN 'not_null:amount_paid' END,
    CASE WHEN d.currency IS NULL THEN 'not_null:currency' END,
    CASE WHEN d.amount_paid < 0 THEN 'check:amount_paid' END,
    CASE WHEN d.payment_id IS NOT NULL AND (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payments) d2 WHERE d2.payment_id = d.payment_id) > 1 THEN 'unique:payment_id' END,
    CASE WHEN d.order_id IS NOT NULL AND (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payments) d2 WHERE d2.order_id = d.order_id) > 1 THEN 'unique:order_id' END,
    CASE WHEN d.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = d.order_id) THEN 'foreign_key:order_id' END], lambda x: x IS NOT NULL))) AS broken_rules
  FROM (SELECT DISTINCT * FROM payments) d
) WHERE len(broken_rules) > 0
UNION ALL
SELECT table_name, row_key, broken_rules FROM (
  SELECT 'order_promotions' AS table_name, CAST(d.order_promo_id AS BIGINT) AS row_key,
  list_sort(list_distinct(list_filter([CASE WHEN d.order_promo_id IS NULL THEN 'not_null:order_promo_id' END,
    CASE WHEN d.order_id IS NULL THEN 'not_null:order_id' END,
    CASE WHEN d.promo_id IS NULL THEN 'not_null:promo_id' END,
    CASE WHEN d.discount_amount_applied IS NULL THEN 'not_null:discount_amount_applied' END,
    CASE WHEN d.applied_datetime IS NULL THEN 'not_null:applied_datetime' END,
    CASE WHEN d.discount_amount_applied < 0 THEN 'check:discount_amount_applied' END,
    CASE WHEN d.order_promo_id IS NOT NULL AND (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_promotions) d2 WHERE d2.order_promo_id = d.order_promo_id) > 1 THEN 'unique:order_promo_id' END,
    CASE WHEN d.order_id IS NOT NULL AND d.promo_id IS NOT NULL AND (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_promotions) d2 WHERE d2.order_id = d.order_id AND d2.promo_id = d.promo_id) > 1 THEN 'unique:order_id,promo_id' END,
    CASE WHEN d.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = d.order_id) THEN 'foreign_key:order_id' END,
    CASE WHEN d.promo_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM promotions p WHERE p.promo_id = d.promo_id) THEN 'foreign_key:promo_id' END], lambda x: x IS NOT NULL))) AS broken_rules
  FROM (SELECT DISTINCT * FROM order_promotions) d
) WHERE len(broken_rules) > 0
UNION ALL
SELECT table_name, row_key, broken_rules FROM (
  SELECT 'return_requests' AS table_name, CAST(d.return_id AS BIGINT) AS row_key,
  list_sort(list_distinct(list_filter([CASE WHEN d.return_id IS NULL THEN 'not_null:return_id' END,
    CASE WHEN d.order_id IS NULL THEN 'not_null:order_id' END,
    CASE WHEN d.customer_id IS NULL THEN 'not_null:customer_id' END,
    CASE WHEN d.return_request_date IS NULL THEN 'not_null:return_request_date' END,
    CASE WHEN d.return_status IS NULL THEN 'not_null:return_status' END,
    CASE WHEN d.return_reason_group IS NULL THEN 'not_null:return_reason_group' END,
    CASE WHEN d.refund_total IS NULL THEN 'not_null:refund_total' END,
    CASE WHEN d.refund_total < 0 THEN 'check:refund_total' END,
    CASE WHEN d.return_id IS NOT NULL AND (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM return_requests) d2 WHERE d2.return_id = d.return_id) > 1 THEN 'unique:return_id' END,
    CASE WHEN d.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = d.order_id) THEN 'foreign_key:order_id' END,
    CASE WHEN d.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = d.customer_id) THEN 'foreign_key:customer_id' END], lambda x: x IS NOT NULL))) AS broken_rules
  FROM (SELECT DISTINCT * FROM return_requests) d
) WHERE len(broken_rules) > 0
UNION ALL
SELECT table_name, row_key, broken_rules FROM (
  SELECT 'return_items' AS table_name, CAST(d.return_item_id AS BIGINT) AS row_key,
  list_sort(list_distinct(list_filter([CASE WHEN d.return_item_id IS NULL THEN 'not_null:return_item_id' END,
    CASE WHEN d.return_id IS NULL THEN 'not_null:return_id' END,
    CASE WHEN d.order_item_id IS NULL THEN 'not_null:order_item_id' END,
    CASE WHEN d.return_quantity IS NULL THEN 'not_null:return_quantity' END,
    CASE WHEN d.refund_amount IS NULL THEN 'not_null:refund_amount' END,
    CASE WHEN d.return_quantity <= 0 THEN 'check:return_quantity' END,
    CASE WHEN d.refund_amount < 0 THEN 'check:refund_amount' END,
    CASE WHEN d.return_item_id IS NOT NULL AND (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM return_items) d2 WHERE d2.return_item_id = d.return_item_id) > 1 THEN 'unique:return_item_id' END,
    CASE WHEN d.return_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM return_requests p WHERE p.return_id = d.return_id) THEN 'foreign_key:return_id' END,
    CASE WHEN d.order_item_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_items p WHERE p.order_item_id = d.order_item_id) THEN 'foreign_key:order_item_id' END], lambda x: x IS NOT NULL))) AS broken_rules
  FROM (SELECT DISTINCT * FROM return_items) d
) WHERE len(broken_rules) > 0
