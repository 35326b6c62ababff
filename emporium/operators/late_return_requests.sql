-- Return requests raised more than 45 whole days after their order.
WITH o AS (SELECT DISTINCT order_id, store_id, order_datetime FROM shop_orders),
x AS (
  SELECT r.return_id, r.order_id, o.store_id,
         CAST(floor(date_diff('second', o.order_datetime, r.return_request_date) / 86400.0) AS INTEGER) AS days_after,
         r.return_status, r.refund_total
  FROM (SELECT DISTINCT * FROM return_requests) r JOIN o ON o.order_id = r.order_id
)
SELECT * FROM x WHERE days_after > 45
