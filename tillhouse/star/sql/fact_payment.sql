-- The payments of loaded orders.
-- uses: located_orders
SELECT payment_id, order_id, strftime(order_date, '%Y%m%d')::INT AS order_date_key,
       strftime(paid_at, '%Y%m%d')::INT AS paid_date_key, channel_id AS channel_key, payment_method_key,
       payment_status, amount, date_diff('minute', order_date, paid_at) AS minutes_to_pay
FROM located_orders
