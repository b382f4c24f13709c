-- The statuses at the end of 14 May 2025.
-- uses: routed_orders, first_payments, first_shipments
WITH known AS (
    SELECT order_id, is_carry_out, CASE WHEN COLUMNS('_at$') < DATE '2025-05-15' THEN COLUMNS('_at$') END
    FROM routed_orders LEFT JOIN first_payments USING (order_id) LEFT JOIN first_shipments USING (order_id)
    WHERE order_date < DATE '2025-05-15'
),
steps AS (
    SELECT *, list_position([failed_at IS NOT NULL, paid_at IS NULL, cancelled_at IS NOT NULL, refunded_at IS NOT NULL,
                             is_carry_out OR delivered_at IS NOT NULL, true], true) AS step
    FROM known
)
SELECT order_id, ['CANCELLED', 'CREATED', 'CANCELLED', 'REFUNDED', 'FULFILLED', 'PAID'][step] AS order_status,
       ['FAILED', 'PENDING', 'REFUNDED', 'REFUNDED', 'PAID', 'PAID'][step] AS payment_status,
       CASE WHEN is_carry_out OR paid_at IS NULL THEN NULL
            WHEN cancelled_at IS NOT NULL THEN 'CANCELLED'
            WHEN delivered_at IS NOT NULL THEN 'DELIVERED'
            ELSE if(shipped_at IS NULL, 'READY', 'SHIPPED') END AS shipment_status,
       paid_at, shipped_at, delivered_at
FROM steps
