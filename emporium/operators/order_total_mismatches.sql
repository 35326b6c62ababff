-- Distinct orders whose stored subtotal, discount or total disagree with lines, promotions, shipping and tax.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
li AS (SELECT order_id, SUM(line_total) AS s FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
op AS (SELECT order_id, SUM(discount_amount_applied) AS d FROM (SELECT DISTINCT * FROM order_promotions) GROUP BY order_id),
e AS (
  SELECT o.order_id, o.order_subtotal, CAST(COALESCE(li.s, 0) AS DECIMAL(38,2)) AS expected_subtotal,
         o.discount_total, CAST(COALESCE(op.d, 0) AS DECIMAL(38,2)) AS expected_discount, o.order_total,
         CAST(greatest(COALESCE(li.s, 0) + o.shipping_fee + o.tax_amount - COALESCE(op.d, 0), 0) AS DECIMAL(38,2)) AS expected_total
  FROM o LEFT JOIN li ON li.order_id = o.order_id LEFT JOIN op ON op.order_id = o.order_id
)
SELECT * FROM e
WHERE order_subtotal <> expected_subtotal OR discount_total <> expected_discount OR order_total <> expected_total
