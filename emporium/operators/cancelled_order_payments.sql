-- Cancelled orders with succeeded payments: how many and how much was taken.
WITH o AS (SELECT DISTINCT order_id, store_id, customer_id, order_total FROM shop_orders WHERE order_status = 'cancelled'),
p AS (SELECT order_id, COUNT(*) AS n, SUM(amount_paid) AS paid FROM payments WHERE payment_status = 'succeeded' GROUP BY order_id)
SELECT o.order_id, o.store_id, o.customer_id, o.order_total, CAST(p.n AS BIGINT) AS payments, CAST(p.paid AS DECIMAL(38,2)) AS amount_paid
FROM o JOIN p ON p.order_id = o.order_id
