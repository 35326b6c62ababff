-- Customer rows beyond one per distinct non-NULL email, compared exactly.
SELECT CAST(COUNT(*) - COUNT(DISTINCT email) AS BIGINT) AS duplicate_customer_emails FROM customers
