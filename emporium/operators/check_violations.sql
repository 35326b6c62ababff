-- Rows breaking each range rule (quantities above 0, amounts at least 0); NULL passes.
SELECT 'products' AS table_name, 'unit_price' AS rule, CAST(COUNT(*) FILTER (WHERE unit_price < 0) AS BIGINT) AS violations FROM products
UNION ALL SELECT 'products' AS table_name, 'unit_cost' AS rule, CAST(COUNT(*) FILTER (WHERE unit_cost < 0) AS BIGINT) AS violations FROM products
UNION ALL SELECT 'promotions' AS table_name, 'promo_value' AS rule, CAST(COUNT(*) FILTER (WHERE promo_value < 0) AS BIGINT) AS violations FROM promotions
UNION ALL SELECT 'promotions' AS table_name, 'min_spend' AS rule, CAST(COUNT(*) FILTER (WHERE min_spend < 0) AS BIGINT) AS violations FROM promotions
UNION ALL SELECT 'shop_orders' AS table_name, 'shipping_fee' AS rule, CAST(COUNT(*) FILTER (WHERE shipping_fee < 0) AS BIGINT) AS violations FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'tax_amount' AS rule, CAST(COUNT(*) FILTER (WHERE tax_amount < 0) AS BIGINT) AS violations FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'order_subtotal' AS rule, CAST(COUNT(*) FILTER (WHERE order_subtotal < 0) AS BIGINT) AS violations FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'discount_total' AS rule, CAST(COUNT(*) FILTER (WHERE discount_total < 0) AS BIGINT) AS violations FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'order_total' AS rule, CAST(COUNT(*) FILTER (WHERE order_total < 0) AS BIGINT) AS violations FROM shop_orders
UNION ALL SELECT 'order_items' AS table_name, 'quantity' AS rule, CAST(COUNT(*) FILTER (WHERE quantity <= 0) AS BIGINT) AS violations FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'unit_price_at_purchase' AS rule, CAST(COUNT(*) FILTER (WHERE unit_price_at_purchase < 0) AS BIGINT) AS violations FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'line_subtotal' AS rule, CAST(COUNT(*) FILTER (WHERE line_subtotal < 0) AS BIGINT) AS violations FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'line_discount' AS rule, CAST(COUNT(*) FILTER (WHERE line_discount < 0) AS BIGINT) AS violations FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'line_total' AS rule, CAST(COUNT(*) FILTER (WHERE line_total < 0) AS BIGINT) AS violations FROM order_items
UNION ALL SELECT 'payments' AS table_name, 'amount_paid' AS rule, CAST(COUNT(*) FILTER (WHERE amount_paid < 0) AS BIGINT) AS violations FROM payments
UNION ALL SELECT 'order_promotions' AS table_name, 'discount_amount_applied' AS rule, CAST(COUNT(*) FILTER (WHERE discount_amount_applied < 0) AS BIGINT) AS violations FROM order_promotions
UNION ALL SELECT 'return_requests' AS table_name, 'refund_total' AS rule, CAST(COUNT(*) FILTER (WHERE refund_total < 0) AS BIGINT) AS violations FROM return_requests
UNION ALL SELECT 'return_items' AS table_name, 'return_quantity' AS rule, CAST(COUNT(*) FILTER (WHERE return_quantity <= 0) AS BIGINT) AS violations FROM return_items
UNION ALL SELECT 'return_items' AS table_name, 'refund_amount' AS rule, CAST(COUNT(*) FILTER (WHERE refund_amount < 0) AS BIGINT) AS violations FROM return_items
