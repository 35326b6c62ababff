-- Each customer with a live order, labelled by the number of distinct live orders.
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT customer_id, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS live_orders,
       CASE WHEN COUNT(DISTINCT order_id) = 1 THEN 'One-Time'
            WHEN COUNT(DISTINCT order_id) BETWEEN 2 AND 5 THEN 'Occasional'
            ELSE 'Repeat' END AS customer_segment
FROM o
WHERE order_status <> 'cancelled' AND customer_id IS NOT NULL
GROUP BY customer_id
