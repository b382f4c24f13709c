-- The payment with the lowest id of each order.
SELECT DISTINCT ON (order_id) * FROM payment ORDER BY order_id, payment_id
