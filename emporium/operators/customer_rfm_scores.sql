-- Recency, frequency and monetary scores from each customer's position in three total orders.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
b AS (
  SELECT customer_id,
         CAST(floor(date_diff('second', MAX(order_datetime), TIMESTAMP '2026-01-01 00:00:00') / 86400.0) AS INTEGER) AS recency_days,
         COUNT(*) AS frequency, SUM(order_total) AS monetary
  FROM o WHERE order_status <> 'cancelled' AND customer_id IS NOT NULL GROUP BY customer_id
),
p AS (
  SELECT *, COUNT(*) OVER () AS n,
         row_number() OVER (ORDER BY recency_days ASC, customer_id ASC) - 1 AS pr,
         row_number() OVER (ORDER BY frequency DESC, customer_id ASC) - 1 AS pf,
         row_number() OVER (ORDER BY monetary DESC, customer_id ASC) - 1 AS pm
  FROM b
)
SELECT customer_id, recency_days, CAST(frequency AS BIGINT) AS frequency, CAST(monetary AS DECIMAL(38,2)) AS monetary,
       CAST(5 - (5 * pr) // n AS INTEGER) AS r_score, CAST(5 - (5 * pf) // n AS INTEGER) AS f_score,
       CAST(5 - (5 * pm) // n AS INTEGER) AS m_score
FROM p
