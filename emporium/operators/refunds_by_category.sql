-- Units returned and item refunds per category of the returned line's product, over counted returns.
WITH li AS (SELECT DISTINCT * FROM order_items),
ri AS (SELECT DISTINCT * FROM return_items)
SELECT c.category_id, CAST(SUM(ri.return_quantity) AS BIGINT) AS units_returned,
       CAST(SUM(ri.refund_amount) AS DECIMAL(38,2)) AS refunds
FROM ri JOIN return_requests r ON r.return_id = ri.return_id
JOIN li ON li.order_item_id = ri.order_item_id
JOIN products p ON p.product_id = li.product_id
JOIN categories c ON c.category_id = p.category_id
WHERE r.return_status IN ('approved', 'received', 'refunded')
GROUP BY c.category_id
