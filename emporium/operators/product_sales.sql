-- Units, revenue, cost and margin per existing product over lines of live orders.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
li AS (SELECT DISTINCT * FROM order_items)
SELECT li.product_id, CAST(SUM(li.quantity) AS BIGINT) AS units_sold,
       CAST(SUM(li.line_total) AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(li.quantity * p.unit_cost) AS DECIMAL(38,2)) AS cost,
       CAST(SUM(li.line_total) - SUM(li.quantity * p.unit_cost) AS DECIMAL(38,2)) AS gross_margin
FROM li JOIN o ON o.order_id = li.order_id JOIN products p ON p.product_id = li.product_id
WHERE o.order_status <> 'cancelled'
GROUP BY li.product_id
