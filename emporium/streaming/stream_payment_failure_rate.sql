-- Daily payment attempts, failures and exact failure percentage per method.
WITH p AS (SELECT DISTINCT * FROM payments),
a AS (SELECT CAST(payment_datetime AS DATE) AS payment_day, payment_method, COUNT(*) AS attempts,
             COUNT(*) FILTER (WHERE payment_status = 'failed') AS failed FROM p GROUP BY 1, 2)
SELECT payment_day, payment_method, CAST(attempts AS BIGINT) AS attempts, CAST(failed AS BIGINT) AS failed,
       CAST((2 * CAST(failed AS HUGEINT) * 10000 + attempts) // (2 * attempts) AS DECIMAL(38,0)) * 0.01 AS failure_pct
FROM a
