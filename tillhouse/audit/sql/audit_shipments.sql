-- Shipments that contradict themselves or their payment.
-- uses: distinct_shipments, first_payments
SELECT 'shipment_fields' AS rule, shipment_id AS offender_id,
       CASE WHEN parcel.status IN ('READY', 'CANCELLED') THEN coalesce(shipped_at, delivered_at) IS NOT NULL
            WHEN parcel.status = 'SHIPPED' THEN shipped_at IS NULL OR delivered_at IS NOT NULL
            WHEN parcel.status = 'DELIVERED' THEN shipped_at IS NULL OR delivered_at IS NULL
            ELSE false END AS status_mismatch,
       (shipped_at IS NULL) <> (ifnull(tracking_number, '') = '') AS tracking_mismatch,
       (shipped_at < paid_at) IS TRUE AS shipped_before_payment,
       (delivered_at <= shipped_at) IS TRUE AS delivered_too_early
FROM distinct_shipments parcel LEFT JOIN first_payments USING (order_id)
WHERE status_mismatch OR tracking_mismatch OR shipped_before_payment OR delivered_too_early
