-- Payment rows beyond one per distinct non-NULL order id.
SELECT CAST(COUNT(*) - COUNT(DISTINCT order_id) AS BIGINT) AS duplicate_payment_order_ids FROM payments
