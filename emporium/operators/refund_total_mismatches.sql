-- Returns whose header refund differs from the sum of their stored item refunds by more than 0.01.
WITH h AS (SELECT DISTINCT return_id, refund_total FROM return_requests),
i AS (SELECT return_id, SUM(refund_amount) AS items FROM return_items GROUP BY return_id)
SELECT CAST(COUNT(*) AS BIGINT) AS refund_total_mismatches
FROM h LEFT JOIN i ON i.return_id = h.return_id
WHERE abs(h.refund_total - COALESCE(i.items, 0)) > 0.01
