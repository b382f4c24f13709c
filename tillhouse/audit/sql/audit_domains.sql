-- Values that are not permitted.
WITH coded (field, offender_id, bad_value, allowed) AS (
    SELECT 'customer_account.status', customer_id, status, ['A', 'I'] FROM customer_account
    UNION ALL SELECT 'product.status', product_id, status, ['A', 'I'] FROM product
    UNION ALL SELECT 'address.country_code', address_id, country_code, ['AR'] FROM address
    UNION ALL SELECT 'sales_order.currency_code', order_id, currency_code, ['ARS'] FROM sales_order
    UNION ALL
    SELECT 'sales_order.status', order_id, status, ['CREATED', 'PAID', 'FULFILLED', 'CANCELLED', 'REFUNDED']
    FROM sales_order
    UNION ALL SELECT 'payment.method', payment_id, method, ['CASH', 'CARD', 'TRANSFER', 'GATEWAY'] FROM payment
    UNION ALL SELECT 'payment.status', payment_id, status, ['PENDING', 'PAID', 'FAILED', 'REFUNDED'] FROM payment
    UNION ALL
    SELECT 'shipment.status', shipment_id, status, ['READY', 'SHIPPED', 'DELIVERED', 'CANCELLED'] FROM shipment
)
SELECT 'domain:' || field AS rule, offender_id, bad_value
FROM coded WHERE bad_value IS NULL OR NOT list_contains(allowed, bad_value)
UNION SELECT 'score_range', nps_id, score::VARCHAR FROM nps_response WHERE score < 0 OR score > 10
UNION SELECT 'positive_quantity', order_item_id, quantity::VARCHAR FROM sales_order_item WHERE quantity < 1
UNION SELECT 'ascii_email', customer_id, email FROM customer_account WHERE strlen(email) > length(email)
