-- Per live order: number of applied promotion rows, a used-any flag and their total discount.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
op AS (SELECT DISTINCT * FROM order_promotions)
SELECT o.order_id, o.customer_id, o.order_subtotal, o.order_total,
       CAST(COUNT(op.order_promo_id) AS BIGINT) AS promos_used,
       CAST(CASE WHEN COUNT(op.order_promo_id) > 0 THEN 1 ELSE 0 END AS INTEGER) AS used_any_promo,
       CAST(COALESCE(SUM(op.discount_amount_applied), 0) AS DECIMAL(38,2)) AS total_discount
FROM o LEFT JOIN op ON op.order_id = o.order_id
WHERE o.order_status <> 'cancelled'
GROUP BY o.order_id, o.customer_id, o.order_subtotal, o.order_total
