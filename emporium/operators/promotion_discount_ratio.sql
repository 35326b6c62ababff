-- Top 20 promotions by own discount over the subtotals of the live orders using them.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
op AS (SELECT DISTINCT * FROM order_promotions),
a AS (
  SELECT pr.promo_id, pr.promo_code, pr.promo_type,
         COUNT(DISTINCT op.order_id) AS orders_using_promo,
         SUM(op.discount_amount_applied) AS d, SUM(o.order_subtotal) AS s
  FROM op JOIN o ON o.order_id = op.order_id
  JOIN promotions pr ON pr.promo_id = op.promo_id
  WHERE o.order_status <> 'cancelled'
  GROUP BY pr.promo_id, pr.promo_code, pr.promo_type
),
b AS (SELECT *, CAST(d * 100 AS HUGEINT) AS d_c, CAST(s * 100 AS HUGEINT) AS s_c FROM a)
SELECT promo_id, promo_code, promo_type, CAST(orders_using_promo AS BIGINT) AS orders_using_promo,
       CAST(d AS DECIMAL(38,2)) AS total_discount_given, CAST(s AS DECIMAL(38,2)) AS subtotal_on_orders,
       CASE WHEN s_c = 0 THEN NULL ELSE
         CAST(sign(d_c) * sign(s_c) * ((2 * abs(d_c) * 10000 + abs(s_c)) // (2 * abs(s_c))) AS DECIMAL(38,0)) * 0.01 END
         AS discount_to_revenue_pct
FROM b
ORDER BY discount_to_revenue_pct DESC NULLS LAST, promo_id ASC
LIMIT 20
