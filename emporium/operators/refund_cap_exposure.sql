-- Per store: returns whose item refunds exceed the order's payments, and the amount withheld by the cap.
WITH i AS (SELECT return_id, SUM(refund_amount) AS items FROM (SELECT DISTINCT * FROM return_items) GROUP BY return_id),
p AS (SELECT order_id, SUM(amount_paid) AS paid FROM payments GROUP BY order_id),
o AS (SELECT DISTINCT order_id, store_id FROM shop_orders),
c AS (
  SELECT r.return_id, r.order_id, i.items, COALESCE(p.paid, 0) AS paid
  FROM return_requests r JOIN i ON i.return_id = r.return_id LEFT JOIN p ON p.order_id = r.order_id
  WHERE i.items > COALESCE(p.paid, 0)
)
SELECT o.store_id, CAST(COUNT(*) AS BIGINT) AS capped_returns, CAST(SUM(items) AS DECIMAL(38,2)) AS item_refunds,
       CAST(SUM(paid) AS DECIMAL(38,2)) AS amount_paid, CAST(SUM(items - paid) AS DECIMAL(38,2)) AS withheld
FROM c JOIN o ON o.order_id = c.order_id GROUP BY o.store_id
