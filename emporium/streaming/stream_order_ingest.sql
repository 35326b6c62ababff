-- The curated order headers after the whole stream: each distinct order once, unchanged.
SELECT DISTINCT * FROM shop_orders
