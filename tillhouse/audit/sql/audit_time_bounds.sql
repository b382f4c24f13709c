-- Timestamps that cannot be right.
-- uses: holidays
WITH moments (field, offender_id, moment) AS (
    SELECT 'customer_account.created_at', customer_id, created_at FROM customer_account
    UNION ALL SELECT 'address.created_at', address_id, created_at FROM address
    UNION ALL SELECT 'sales_order.order_date', order_id, order_date FROM sales_order
    UNION ALL SELECT 'payment.paid_at', payment_id, paid_at FROM payment
    UNION ALL SELECT 'shipment.shipped_at', shipment_id, shipped_at FROM shipment
    UNION ALL SELECT 'shipment.delivered_at', shipment_id, delivered_at FROM shipment
    UNION ALL SELECT 'web_session.started_at', session_id, started_at FROM web_session
    UNION ALL SELECT 'web_session.ended_at', session_id, ended_at FROM web_session
    UNION ALL SELECT 'nps_response.responded_at', nps_id, responded_at FROM nps_response
)
SELECT 'nothing_after_snapshot' AS rule, offender_id, field FROM moments WHERE moment >= DATE '2025-10-01'
UNION SELECT 'order_in_period', order_id, 'sales_order.order_date'
FROM sales_order WHERE order_date < DATE '2024-01-01' OR order_date >= DATE '2025-10-01'
UNION SELECT 'session_end_after_start', session_id, 'web_session.ended_at' FROM web_session WHERE ended_at < started_at
UNION SELECT 'store_hours', order_id, 'sales_order.order_date'
FROM sales_order
WHERE channel_id = 2 AND (dayname(order_date) = 'Sunday' OR order_date::DATE IN (SELECT holiday FROM holidays)
                          OR order_date::TIME < TIME '10:00:00' OR order_date::TIME >= TIME '21:00:00')
