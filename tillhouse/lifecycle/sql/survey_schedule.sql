-- When each completed order's customer is asked for a score.
-- uses: routed_orders, first_payments, first_shipments
SELECT order_id, customer_id, channel_id,
       if(is_carry_out, order_date::DATE + 1, delivered_at::DATE + 7) + TIME '10:00:00' AS due_at
FROM routed_orders JOIN first_payments USING (order_id) LEFT JOIN first_shipments USING (order_id)
WHERE paid_at IS NOT NULL AND cancelled_at IS NULL AND due_at IS NOT NULL
