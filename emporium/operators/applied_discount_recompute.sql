-- Applied promotions recomputed from type, order and cap, against the stored amounts.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
op AS (SELECT DISTINCT * FROM order_promotions),
r AS (
  SELECT op.order_promo_id, op.order_id, op.promo_id, op.discount_amount_applied,
         o.order_subtotal + o.shipping_fee AS cap,
         CASE p.promo_type
           WHEN 'percent' THEN CAST(greatest(sign(o.order_subtotal * p.promo_value)
                 * ((2 * abs(CAST(o.order_subtotal * p.promo_value * 10000 AS HUGEINT)) + 10000) // 20000), 0) AS DECIMAL(38,0)) * 0.01
           WHEN 'fixed' THEN CAST(round(greatest(p.promo_value, 0), 2) AS DECIMAL(38,2))
           WHEN 'free_shipping' THEN CAST(round(greatest(o.shipping_fee, 0), 2) AS DECIMAL(38,2))
         END AS raw
  FROM op JOIN o ON o.order_id = op.order_id JOIN promotions p ON p.promo_id = op.promo_id
),
t AS (SELECT *, SUM(raw) OVER (PARTITION BY order_id) AS tot FROM r),
x AS (
  SELECT *,
    CASE WHEN tot > cap THEN
      CAST(sign(raw * cap) * sign(tot) * ((2 * abs(CAST(raw * cap * 10000 AS HUGEINT)) * 100 + abs(CAST(tot * 10000 AS HUGEINT)))
           // (2 * abs(CAST(tot * 10000 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01
    ELSE raw END AS expected_discount
  FROM t
)
SELECT order_promo_id, order_id, promo_id, CAST(expected_discount AS DECIMAL(38,2)) AS expected_discount,
       discount_amount_applied, COALESCE(expected_discount = discount_amount_applied, false) AS matches
FROM x
