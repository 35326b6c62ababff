-- Live revenue and units by category and month with subtotals per category, per month and overall.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
li AS (SELECT DISTINCT * FROM order_items),
x AS (
  SELECT p.category_id, CAST(date_trunc('month', o.order_datetime) AS DATE) AS order_month, li.line_total, li.quantity
  FROM li JOIN o ON o.order_id = li.order_id LEFT JOIN products p ON p.product_id = li.product_id
  WHERE o.order_status <> 'cancelled'
)
SELECT CASE WHEN GROUPING(category_id) = 0 AND GROUPING(order_month) = 0 THEN 'category_month'
            WHEN GROUPING(category_id) = 0 THEN 'category'
            WHEN GROUPING(order_month) = 0 THEN 'month' ELSE 'total' END AS level,
       category_id, order_month, CAST(SUM(line_total) AS DECIMAL(38,2)) AS revenue, CAST(SUM(quantity) AS BIGINT) AS units
FROM x GROUP BY CUBE (category_id, order_month)
