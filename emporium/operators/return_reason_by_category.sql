-- Returned lines, units and item refunds by product category and return reason, rejected returns left out.
WITH ri AS (SELECT DISTINCT * FROM return_items),
li AS (SELECT DISTINCT order_item_id, product_id FROM order_items)
SELECT p.category_id, r.return_reason_group, CAST(COUNT(*) AS BIGINT) AS return_lines,
       CAST(SUM(ri.return_quantity) AS BIGINT) AS units_returned, CAST(SUM(ri.refund_amount) AS DECIMAL(38,2)) AS refunds
FROM ri JOIN (SELECT DISTINCT * FROM return_requests) r ON r.return_id = ri.return_id
JOIN li ON li.order_item_id = ri.order_item_id
LEFT JOIN products p ON p.product_id = li.product_id
WHERE r.return_status <> 'rejected'
GROUP BY 1, 2
