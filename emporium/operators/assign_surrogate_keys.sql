-- Dense surrogate keys 1..n for customers in signup order, then id.
WITH c AS (SELECT DISTINCT customer_id, signup_date FROM customers)
SELECT customer_id, CAST(row_number() OVER (ORDER BY signup_date ASC NULLS LAST, customer_id ASC) AS BIGINT) AS customer_sk FROM c
