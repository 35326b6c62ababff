-- Per store: return headers against item refunds, and returns whose header and items differ by over 0.01.
WITH o AS (SELECT DISTINCT order_id, store_id FROM shop_orders),
i AS (SELECT return_id, SUM(refund_amount) AS s FROM (SELECT DISTINCT * FROM return_items) GROUP BY return_id),
r AS (
  SELECT o.store_id, rr.return_id, rr.refund_total, COALESCE(i.s, 0) AS items
  FROM (SELECT DISTINCT * FROM return_requests) rr JOIN o ON o.order_id = rr.order_id LEFT JOIN i ON i.return_id = rr.return_id
)
SELECT store_id, CAST(COUNT(*) AS BIGINT) AS returns, CAST(SUM(refund_total) AS DECIMAL(38,2)) AS header_refunds,
       CAST(SUM(items) AS DECIMAL(38,2)) AS item_refunds, CAST(SUM(refund_total) - SUM(items) AS DECIMAL(38,2)) AS difference,
       CAST(COUNT(*) FILTER (WHERE abs(refund_total - items) > 0.01) AS BIGINT) AS mismatched_returns
FROM r GROUP BY store_id
