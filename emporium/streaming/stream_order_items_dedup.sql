-- The curated order lines after the whole stream: each distinct line once, unchanged.
SELECT DISTINCT * FROM order_items
