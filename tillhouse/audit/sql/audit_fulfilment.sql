-- Orders that were not fulfilled as their channel demands.
-- uses: routed_orders
SELECT 'store_matches_channel' AS rule, order_id AS offender_id
FROM sales_order WHERE if(channel_id = 1, store_id IS NOT NULL, store_id IS NULL)
UNION SELECT 'carry_out_has_no_shipping', order_id
FROM routed_orders WHERE is_carry_out AND (shipping_fee <> 0 OR order_id IN (SELECT order_id FROM shipment))
UNION SELECT 'online_not_to_store', order_id
FROM sales_order SEMI JOIN store ON address_id = shipping_address_id WHERE channel_id = 1
UNION SELECT 'shipping_tariff', order_id
FROM routed_orders
WHERE NOT is_carry_out AND shipping_fee <> 0 AND (subtotal >= 45000 OR shipping_fee <> shipping_tariff)
UNION SELECT 'paid_online_has_shipment', order_id
FROM sales_order ANTI JOIN shipment USING (order_id)
WHERE channel_id = 1 AND status IN ('PAID', 'FULFILLED', 'REFUNDED')
