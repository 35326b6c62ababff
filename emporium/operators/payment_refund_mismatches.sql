-- Payments whose status says something else than the payouts made for them.
WITH sent AS (SELECT payment_id, sum(payout_amount) AS back FROM (SELECT DISTINCT * FROM refund_payouts) GROUP BY payment_id),
both_sides AS (SELECT p.*, coalesce(s.back, 0) AS refunded FROM (SELECT DISTINCT * FROM payments) p LEFT JOIN sent s USING (payment_id))
SELECT payment_id, order_id, payment_status, amount_paid, refunded AS refunded_amount, amount_paid - refunded AS kept_amount
FROM both_sides
WHERE CASE payment_status
    WHEN 'succeeded' THEN refunded <> 0
    WHEN 'failed' THEN refunded <> 0
    WHEN 'partial_refund' THEN refunded <= 0 OR refunded >= amount_paid
    WHEN 'refunded' THEN refunded <> amount_paid
    ELSE true END
