-- One row per store: live sales, cost, promotion discounts, counted refunds and net contribution.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
li AS (SELECT DISTINCT * FROM order_items),
op AS (SELECT DISTINCT * FROM order_promotions),
ri AS (SELECT DISTINCT * FROM return_items),
lo AS (SELECT * FROM o WHERE order_status <> 'cancelled'),
n AS (SELECT store_id, COUNT(*) AS live_orders FROM lo GROUP BY store_id),
s AS (
  SELECT lo.store_id, SUM(li.line_total) AS revenue, SUM(li.quantity * p.unit_cost) AS cost
  FROM lo JOIN li ON li.order_id = lo.order_id LEFT JOIN products p ON p.product_id = li.product_id
  GROUP BY lo.store_id
),
pd AS (SELECT lo.store_id, SUM(op.discount_amount_applied) AS d FROM op JOIN lo ON lo.order_id = op.order_id GROUP BY lo.store_id),
rf AS (
  SELECT o.store_id, SUM(ri.refund_amount) AS r
  FROM ri JOIN return_requests rr ON rr.return_id = ri.return_id
  JOIN li ON li.order_item_id = ri.order_item_id JOIN o ON o.order_id = li.order_id
  WHERE rr.return_status IN ('approved', 'received', 'refunded')
  GROUP BY o.store_id
)
SELECT st.store_id, st.store_name, CAST(COALESCE(n.live_orders, 0) AS BIGINT) AS live_orders,
       CAST(COALESCE(s.revenue, 0) AS DECIMAL(38,2)) AS revenue, CAST(COALESCE(s.cost, 0) AS DECIMAL(38,2)) AS cost,
       CAST(COALESCE(pd.d, 0) AS DECIMAL(38,2)) AS promo_discounts, CAST(COALESCE(rf.r, 0) AS DECIMAL(38,2)) AS refunds,
       CAST(COALESCE(s.revenue, 0) - COALESCE(s.cost, 0) - COALESCE(pd.d, 0) - COALESCE(rf.r, 0) AS DECIMAL(38,2)) AS net_contribution
FROM stores st LEFT JOIN n ON n.store_id = st.store_id LEFT JOIN s ON s.store_id = st.store_id
LEFT JOIN pd ON pd.store_id = st.store_id LEFT JOIN rf ON rf.store_id = st.store_id
