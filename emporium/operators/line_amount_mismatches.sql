-- Distinct lines whose stored amounts differ from max(0, quantity x price paid) or carry a discount.
WITH li AS (SELECT DISTINCT * FROM order_items),
e AS (SELECT *, CAST(round(greatest(quantity * unit_price_at_purchase, 0), 2) AS DECIMAL(38,2)) AS expected_line_total FROM li)
SELECT order_item_id, quantity, unit_price_at_purchase, line_subtotal, line_discount, line_total, expected_line_total
FROM e
WHERE line_subtotal <> expected_line_total OR line_total <> expected_line_total OR line_discount <> 0
