-- Each order with the first reason for not loading it, or null.
-- uses: distinct_orders, distinct_payments
SELECT placed.*,
       CASE WHEN order_id NOT IN (SELECT order_id FROM sales_order_item) THEN 'no_items'
            WHEN channel IS NULL THEN 'unknown_channel'
            WHEN coalesce(status, '') NOT IN ('CREATED', 'PAID', 'FULFILLED', 'CANCELLED', 'REFUNDED')
                THEN 'unknown_status'
            WHEN methods IS NULL THEN 'no_payment'
            WHEN len(methods) > 1 THEN 'several_payments'
            WHEN coalesce(methods[1], '') NOT IN ('CASH', 'CARD', 'TRANSFER', 'GATEWAY') THEN 'unknown_method'
       END AS reason
FROM distinct_orders placed
LEFT JOIN (SELECT order_id, list(method) AS methods FROM distinct_payments GROUP BY order_id) USING (order_id)
