-- Live orders no payment of which went through within two hours.
WITH live AS (SELECT DISTINCT order_id, store_id, order_datetime, order_total FROM shop_orders WHERE order_status <> 'cancelled'),
tries AS (SELECT DISTINCT payment_id, order_id, payment_status, payment_datetime FROM payments)
SELECT o.order_id, o.store_id, o.order_datetime, o.order_total,
       (SELECT count(*) FROM tries t WHERE t.order_id = o.order_id AND t.payment_status = 'failed') AS failed_attempts
FROM live o
WHERE NOT EXISTS (
    SELECT 1 FROM tries t
    WHERE t.order_id = o.order_id AND t.payment_status <> 'failed' AND t.payment_datetime <= o.order_datetime + INTERVAL 120 MINUTE)
