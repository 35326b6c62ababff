-- Return and payment pairs of one order where the return's refund exceeds that payment.
SELECT CAST(COUNT(*) AS BIGINT) AS refunds_exceeding_amount_paid
FROM return_requests r JOIN payments p ON p.order_id = r.order_id
WHERE r.refund_total > p.amount_paid
