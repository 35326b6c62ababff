-- Order lines with more units returned than bought.
SELECT l.order_item_id, l.order_id, l.quantity, sum(i.return_quantity) AS returned_units, count(DISTINCT i.return_id) AS returns, sum(i.refund_amount) AS item_refunds
FROM (SELECT DISTINCT * FROM return_items) i
JOIN (SELECT DISTINCT return_id FROM return_requests WHERE return_status IN ('approved', 'received', 'refunded')) r USING (return_id)
JOIN (SELECT DISTINCT order_item_id, order_id, quantity FROM order_items) l USING (order_item_id)
GROUP BY ALL HAVING sum(i.return_quantity) > l.quantity
