-- The first and sixth business day on which a paid shipment could leave.
-- uses: distinct_shipments, first_payments, holidays
WITH candidates AS (SELECT order_id, paid_at, paid_at::DATE + unnest(range(20))::INT AS day FROM first_payments),
open_days AS (
    SELECT order_id, list(day ORDER BY day) AS days
    FROM candidates ANTI JOIN holidays ON day = holiday
    WHERE isodow(day) <= 5 AND paid_at < day + TIME '13:00:00'
    GROUP BY order_id
)
SELECT shipment_id, order_id, days[1] AS promised_dispatch_date, days[6] AS promised_delivery_date,
       shipped_at::DATE > days[1] AS dispatched_late, delivered_at::DATE > days[6] AS delivered_late
FROM distinct_shipments JOIN open_days USING (order_id)
