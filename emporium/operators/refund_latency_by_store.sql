-- Nearest-rank percentiles of whole days to the last payout, per store.
WITH paid AS (SELECT return_id, max(payout_datetime) AS paid_at FROM refund_payouts GROUP BY return_id),
stores_of AS (SELECT DISTINCT order_id, store_id FROM shop_orders),
judged AS (
    SELECT s.store_id, p.paid_at IS NOT NULL AS is_paid,
           CAST(floor((epoch_us(p.paid_at) - epoch_us(r.return_request_date))::HUGEINT / 86400000000.0) AS INT) AS days,
           r.return_status IN ('approved', 'received', 'refunded') AND r.refund_total > 0 AS owed
    FROM (SELECT DISTINCT * FROM return_requests) r JOIN stores_of s USING (order_id) LEFT JOIN paid p USING (return_id)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY store_id, is_paid ORDER BY days) AS rank, count(*) OVER (PARTITION BY store_id, is_paid) AS total
    FROM judged WHERE is_paid OR owed)
SELECT store_id, count(*) FILTER (is_paid) AS paid_returns,
       min(days) FILTER (is_paid AND rank >= 0.5 * total) AS p50_days,
       min(days) FILTER (is_paid AND rank >= 0.9 * total) AS p90_days,
       max(days) FILTER (is_paid) AS max_days,
       count(*) FILTER (NOT is_paid) AS unpaid_returns
FROM ranked GROUP BY store_id
