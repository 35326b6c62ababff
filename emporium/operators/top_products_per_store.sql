-- Three best-selling products by live revenue within each store's orders.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
li AS (SELECT DISTINCT * FROM order_items),
a AS (
  SELECT o.store_id, li.product_id, SUM(li.line_total) AS revenue, SUM(li.quantity) AS units
  FROM li JOIN o ON o.order_id = li.order_id WHERE o.order_status <> 'cancelled'
  GROUP BY o.store_id, li.product_id
),
r AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY revenue DESC, product_id ASC NULLS LAST) AS rk FROM a)
SELECT store_id, CAST(rk AS INTEGER) AS rank, product_id, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(units AS BIGINT) AS units
FROM r WHERE rk <= 3
