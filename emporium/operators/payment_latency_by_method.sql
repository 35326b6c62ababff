-- Seconds from order to payment per method: nearest-rank median and 90th percentile, and the maximum.
WITH o AS (SELECT DISTINCT order_id, order_datetime FROM shop_orders),
x AS (
  SELECT p.payment_method, date_diff('second', o.order_datetime, p.payment_datetime) AS latency
  FROM (SELECT DISTINCT * FROM payments) p JOIN o ON o.order_id = p.order_id
),
r AS (
  SELECT payment_method, latency,
         row_number() OVER (PARTITION BY payment_method ORDER BY latency) AS rk,
         COUNT(*) OVER (PARTITION BY payment_method) AS n
  FROM x
)
SELECT payment_method, CAST(MAX(n) AS BIGINT) AS payments,
       CAST(MIN(latency) FILTER (WHERE rk >= ceil(0.5 * n)) AS BIGINT) AS p50_seconds,
       CAST(MIN(latency) FILTER (WHERE rk >= ceil(0.9 * n)) AS BIGINT) AS p90_seconds,
       CAST(MAX(latency) AS BIGINT) AS max_seconds
FROM r GROUP BY payment_method
