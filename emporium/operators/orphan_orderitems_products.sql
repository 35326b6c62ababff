-- Stored order_items rows, copies included, whose product_id matches no products row; NULL counts as unmatched.
SELECT CAST(COUNT(*) AS BIGINT) AS orphan_orderitems_products
FROM order_items c
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)
