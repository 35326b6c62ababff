-- Daily counted return requests and header refunds per store of the return's order.
WITH o AS (SELECT DISTINCT order_id, store_id FROM shop_orders),
r AS (SELECT DISTINCT * FROM return_requests WHERE return_status IN ('approved', 'received', 'refunded'))
SELECT o.store_id, CAST(r.return_request_date AS DATE) AS request_day, CAST(COUNT(*) AS BIGINT) AS returns,
       CAST(SUM(r.refund_total) AS DECIMAL(38,2)) AS refunds
FROM r JOIN o ON o.order_id = r.order_id GROUP BY 1, 2
