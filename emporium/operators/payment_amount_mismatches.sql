-- Payments whose amount is not 0 when failed, or the order's whole total otherwise.
WITH o AS (SELECT DISTINCT order_id, order_total FROM shop_orders),
e AS (
  SELECT p.payment_id, p.order_id, p.payment_status, p.amount_paid,
         CAST(CASE WHEN p.payment_status = 'failed' THEN 0 ELSE o.order_total END AS DECIMAL(18,2)) AS expected_amount
  FROM (SELECT DISTINCT * FROM payments) p JOIN o ON o.order_id = p.order_id
)
SELECT * FROM e WHERE amount_paid <> expected_amount
