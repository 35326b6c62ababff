-- Distinct live orders and their value per store and event-time hour.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE order_status <> 'cancelled')
SELECT store_id, date_trunc('hour', order_datetime) AS window_start,
       date_trunc('hour', order_datetime) + INTERVAL 1 HOUR AS window_end,
       CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(order_total) AS DECIMAL(38,2)) AS order_value
FROM o GROUP BY 1, 2, 3
