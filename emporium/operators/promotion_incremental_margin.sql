-- Margin of each promotion's store in the promotion's window and in the equally long time before it.
WITH orders AS (SELECT DISTINCT * FROM shop_orders),
earned AS (
    SELECT l.order_id, sum(l.line_total - l.quantity * p.unit_cost) AS margin
    FROM (SELECT DISTINCT * FROM order_items) l JOIN products p USING (product_id) GROUP BY l.order_id),
given AS (SELECT order_id, sum(discount_amount_applied) AS discount FROM (SELECT DISTINCT * FROM order_promotions) GROUP BY order_id),
live AS (
    SELECT o.store_id, o.order_datetime AS at, coalesce(e.margin, 0) - coalesce(g.discount, 0) AS margin
    FROM orders o LEFT JOIN earned e USING (order_id) LEFT JOIN given g USING (order_id) WHERE o.order_status <> 'cancelled'),
runs AS (
    SELECT promo_id, store_id, start_date::TIMESTAMP AS starts, end_date::TIMESTAMP AS ends, start_date::TIMESTAMP - (end_date::TIMESTAMP - start_date::TIMESTAMP) AS before
    FROM promotions WHERE end_date > start_date),
sums AS (
    SELECT r.promo_id, r.store_id, r.before, r.ends,
           count(*) FILTER (l.at >= r.starts) AS window_orders, count(*) FILTER (l.at < r.starts) AS baseline_orders,
           coalesce(sum(l.margin) FILTER (l.at >= r.starts), 0) AS window_margin, coalesce(sum(l.margin) FILTER (l.at < r.starts), 0) AS baseline_margin
    FROM runs r LEFT JOIN live l ON l.store_id = r.store_id AND l.at BETWEEN r.before AND r.ends GROUP BY ALL)
SELECT promo_id, store_id, window_orders, baseline_orders, window_margin, baseline_margin,
       CASE WHEN (SELECT min(order_datetime) FROM orders) <= before AND (SELECT max(order_datetime) FROM orders) >= ends THEN window_margin - baseline_margin END AS incremental_margin
FROM sums
