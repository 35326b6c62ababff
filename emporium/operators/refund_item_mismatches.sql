-- Distinct returned lines whose refund is not max(0, returned quantity x price paid).
WITH ri AS (SELECT DISTINCT * FROM return_items),
li AS (SELECT DISTINCT order_item_id, unit_price_at_purchase FROM order_items),
e AS (
  SELECT ri.return_item_id, ri.order_item_id, ri.return_quantity, ri.refund_amount,
         CAST(round(greatest(ri.return_quantity * li.unit_price_at_purchase, 0), 2) AS DECIMAL(38,2)) AS expected_refund
  FROM ri JOIN li ON li.order_item_id = ri.order_item_id
)
SELECT * FROM e WHERE refund_amount <> expected_refund
