-- Cohorts by month of first live order and the share active in each later month.
WITH a AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_datetime) AS DATE) AS month
  FROM shop_orders WHERE order_status <> 'cancelled' AND customer_id IS NOT NULL
),
c AS (SELECT customer_id, MIN(month) AS cohort_month FROM a GROUP BY customer_id),
z AS (SELECT cohort_month, COUNT(*) AS size FROM c GROUP BY cohort_month),
k AS (
  SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since, COUNT(*) AS act
  FROM a JOIN c ON c.customer_id = a.customer_id GROUP BY 1, 2
)
SELECT k.cohort_month, k.months_since, CAST(z.size AS BIGINT) AS cohort_size, CAST(k.act AS BIGINT) AS active_customers,
       CAST((2 * CAST(k.act AS HUGEINT) * 10000 + z.size) // (2 * z.size) AS DECIMAL(38,0)) * 0.01 AS retention_pct
FROM k JOIN z ON z.cohort_month = k.cohort_month
