-- Each return's header against its item refunds capped at what the order paid.
WITH r AS (SELECT DISTINCT * FROM return_requests),
i AS (SELECT return_id, SUM(refund_amount) AS s FROM (SELECT DISTINCT * FROM return_items) GROUP BY return_id),
p AS (SELECT order_id, SUM(amount_paid) AS s FROM (SELECT DISTINCT * FROM payments) GROUP BY order_id),
e AS (
  SELECT r.return_id, CAST(COALESCE(i.s, 0) AS DECIMAL(38,2)) AS item_refund_total,
         CAST(COALESCE(p.s, 0) AS DECIMAL(38,2)) AS amount_paid, r.refund_total
  FROM r LEFT JOIN i ON i.return_id = r.return_id LEFT JOIN p ON p.order_id = r.order_id
)
SELECT return_id, item_refund_total, amount_paid, least(item_refund_total, amount_paid) AS expected_refund_total,
       refund_total, refund_total = least(item_refund_total, amount_paid) AS matches
FROM e
