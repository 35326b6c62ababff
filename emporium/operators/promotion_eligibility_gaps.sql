-- Applied promotions that belong to another store, fall outside their window or miss the minimum spend.
WITH o AS (SELECT DISTINCT order_id, store_id, order_datetime, order_subtotal FROM shop_orders),
op AS (SELECT DISTINCT order_promo_id, order_id, promo_id FROM order_promotions),
r AS (
  SELECT op.order_promo_id, op.order_id, op.promo_id,
         list_filter([CASE WHEN o.store_id <> p.store_id THEN 'other_store' END,
                      CASE WHEN o.order_datetime < CAST(p.start_date AS TIMESTAMP) OR o.order_datetime > CAST(p.end_date AS TIMESTAMP)
                           THEN 'outside_window' END,
                      CASE WHEN o.order_subtotal < p.min_spend THEN 'below_min_spend' END], lambda x: x IS NOT NULL) AS reasons
  FROM op JOIN o ON o.order_id = op.order_id JOIN promotions p ON p.promo_id = op.promo_id
)
SELECT * FROM r WHERE len(reasons) > 0
