-- Revenue per store and month of live orders, with growth against the month before.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
li AS (SELECT order_id, SUM(line_total) AS rev FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
m AS (
  SELECT o.store_id, CAST(date_trunc('month', o.order_datetime) AS DATE) AS order_month, COUNT(*) AS orders,
         SUM(COALESCE(li.rev, 0)) AS revenue
  FROM o LEFT JOIN li ON li.order_id = o.order_id
  WHERE o.order_status <> 'cancelled'
  GROUP BY 1, 2
),
j AS (
  SELECT m.*, p.revenue AS prev, CAST((m.revenue - p.revenue) * 100 AS HUGEINT) AS dn, CAST(p.revenue * 100 AS HUGEINT) AS dd
  FROM m LEFT JOIN m p ON p.store_id = m.store_id AND p.order_month = CAST(m.order_month - INTERVAL 1 MONTH AS DATE)
)
SELECT store_id, order_month, CAST(orders AS BIGINT) AS orders, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(prev AS DECIMAL(38,2)) AS prev_month_revenue,
       CASE WHEN dd IS NULL OR dd = 0 THEN NULL ELSE
         CAST(sign(dn) * sign(dd) * ((2 * abs(dn) * 10000 + abs(dd)) // (2 * abs(dd))) AS DECIMAL(38,0)) * 0.01 END AS mom_growth_pct
FROM j
