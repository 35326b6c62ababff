-- Delivered orders having a payment that went through.
SELECT DISTINCT o.order_id, o.customer_id, o.order_total
FROM shop_orders o
WHERE o.order_status = 'delivered'
  AND EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.order_id
              AND p.payment_status IN ('succeeded', 'partial_refund', 'refunded'))
