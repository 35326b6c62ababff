-- Payment attempts and amounts by the order's store, payment method and status.
WITH o AS (SELECT DISTINCT order_id, store_id FROM shop_orders)
SELECT o.store_id, p.payment_method, p.payment_status, CAST(COUNT(*) AS BIGINT) AS payments,
       CAST(SUM(p.amount_paid) AS DECIMAL(38,2)) AS amount
FROM (SELECT DISTINCT * FROM payments) p JOIN o ON o.order_id = p.order_id
GROUP BY 1, 2, 3
