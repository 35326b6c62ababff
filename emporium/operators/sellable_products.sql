-- Active products with the number of active products of their store and a sellable flag.
WITH a AS (SELECT DISTINCT product_id, store_id FROM products WHERE is_active = 1),
s AS (SELECT store_id, COUNT(DISTINCT product_id) AS n FROM a GROUP BY store_id)
SELECT a.product_id, a.store_id, CAST(s.n AS BIGINT) AS active_in_store, s.n >= 5 AS store_sellable
FROM a JOIN s ON s.store_id IS NOT DISTINCT FROM a.store_id
