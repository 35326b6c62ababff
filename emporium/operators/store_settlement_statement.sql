-- Balance after each month as everything collected less everything refunded until then.
WITH stores_of AS (SELECT DISTINCT order_id, store_id FROM shop_orders),
paid AS (SELECT DISTINCT p.*, s.store_id FROM payments p JOIN stores_of s USING (order_id)),
moves AS (
    SELECT store_id, date_trunc('month', payment_datetime)::DATE AS statement_month, amount_paid AS incoming, 0 AS outgoing FROM paid WHERE payment_status <> 'failed'
    UNION ALL
    SELECT p.store_id, date_trunc('month', o.payout_datetime)::DATE, 0, o.payout_amount FROM (SELECT DISTINCT * FROM refund_payouts) o JOIN paid p USING (payment_id)),
months AS (SELECT DISTINCT store_id, statement_month FROM moves)
SELECT m.store_id, m.statement_month,
       coalesce(sum(v.incoming - v.outgoing) FILTER (v.statement_month < m.statement_month), 0) AS opening_balance,
       coalesce(sum(v.incoming) FILTER (v.statement_month = m.statement_month), 0) AS collected,
       coalesce(sum(v.outgoing) FILTER (v.statement_month = m.statement_month), 0) AS refunded,
       sum(v.incoming - v.outgoing) FILTER (v.statement_month <= m.statement_month) AS closing_balance
FROM months m JOIN moves v USING (store_id) GROUP BY ALL
