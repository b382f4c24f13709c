-- The orders without a payment in time once both streams have ended.
SELECT DISTINCT order_id, customer_id, order_date, order_date + INTERVAL 72 HOUR AS deadline, total_amount
FROM sales_order placed
ANTI JOIN payment ON payment.order_id = placed.order_id AND paid_at BETWEEN order_date AND order_date + INTERVAL 72 HOUR
