-- Orders whose payments and shipments do not fit them.
-- uses: first_payments, first_shipments
SELECT 'exactly_one_payment' AS rule, order_id AS offender_id
FROM sales_order LEFT JOIN payment USING (order_id) GROUP BY order_id HAVING count(DISTINCT payment_id) <> 1
UNION SELECT 'at_most_one_shipment', order_id FROM shipment GROUP BY order_id HAVING count(DISTINCT shipment_id) > 1
UNION SELECT 'state_combination', order_id
FROM sales_order placed JOIN first_payments paid USING (order_id) LEFT JOIN first_shipments parcel USING (order_id)
WHERE (placed.status || '/' || paid.status || if(shipment_id IS NULL, '.', '+' || parcel.status) IN (
    'CREATED/PENDING.', 'PAID/PAID+READY', 'PAID/PAID+SHIPPED', 'FULFILLED/PAID+DELIVERED', 'FULFILLED/PAID.',
    'CANCELLED/FAILED.', 'CANCELLED/REFUNDED+CANCELLED', 'REFUNDED/REFUNDED+DELIVERED', 'REFUNDED/REFUNDED.'
)) IS NOT TRUE
