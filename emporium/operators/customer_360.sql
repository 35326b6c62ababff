-- One summary row per customer account.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
lo AS (SELECT * FROM o WHERE order_status <> 'cancelled' AND customer_id IS NOT NULL),
pr AS (SELECT DISTINCT order_id FROM order_promotions),
a AS (
  SELECT lo.customer_id, COUNT(*) AS n, SUM(lo.order_total) AS spend, MIN(lo.order_datetime) AS f, MAX(lo.order_datetime) AS l,
         COUNT(pr.order_id) AS promo
  FROM lo LEFT JOIN pr ON pr.order_id = lo.order_id GROUP BY lo.customer_id
),
r AS (SELECT customer_id, COUNT(*) AS k FROM return_requests GROUP BY customer_id)
SELECT c.customer_id, c.email, CAST(COALESCE(a.n, 0) AS BIGINT) AS live_orders,
       CAST(COALESCE(a.spend, 0) AS DECIMAL(38,2)) AS total_spend, a.f AS first_order_at, a.l AS last_order_at,
       CAST(COALESCE(a.promo, 0) AS BIGINT) AS promo_orders, CAST(COALESCE(r.k, 0) AS BIGINT) AS return_requests,
       CASE WHEN a.n IS NULL THEN 'None' WHEN a.n = 1 THEN 'One-Time' WHEN a.n BETWEEN 2 AND 5 THEN 'Occasional' ELSE 'Repeat' END
         AS customer_segment
FROM customers c LEFT JOIN a ON a.customer_id = c.customer_id LEFT JOIN r ON r.customer_id = c.customer_id
