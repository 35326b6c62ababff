-- Mean price paid per existing product against its current list price.
WITH li AS (SELECT DISTINCT * FROM order_items),
a AS (
  SELECT li.product_id, COUNT(*) AS n, SUM(li.unit_price_at_purchase) AS paid, p.unit_price
  FROM li JOIN products p ON p.product_id = li.product_id GROUP BY li.product_id, p.unit_price
),
b AS (SELECT *, CAST(paid * 100 AS HUGEINT) AS pc, CAST((paid - n * unit_price) * 100 AS HUGEINT) AS dn,
             CAST(n * unit_price * 100 AS HUGEINT) AS dd FROM a)
SELECT product_id, CAST(n AS BIGINT) AS lines,
       CAST(sign(pc) * ((2 * abs(pc) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS avg_paid_price, unit_price,
       CASE WHEN dd = 0 THEN NULL ELSE CAST(sign(dn) * sign(dd) * ((2 * abs(dn) * 10000 + abs(dd)) // (2 * abs(dd))) AS DECIMAL(38,0)) * 0.01 END
         AS drift_pct
FROM b
