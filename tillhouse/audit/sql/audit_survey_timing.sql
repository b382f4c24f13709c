-- Responses given before the customer could have been asked.
-- uses: first_shipments
WITH invitations AS (
    SELECT customer_id, channel_id, if(shipment_id IS NULL, order_date::DATE + 1, delivered_at::DATE + 7) AS asked_from
    FROM sales_order placed LEFT JOIN first_shipments USING (order_id)
    WHERE placed.status IN ('FULFILLED', 'REFUNDED')
)
SELECT 'survey_after_fulfilment' AS rule, nps_id AS offender_id, min(asked_from) AS first_eligible_date
FROM nps_response LEFT JOIN invitations USING (customer_id, channel_id)
WHERE customer_id IS NOT NULL
GROUP BY nps_id HAVING count(*) FILTER (asked_from <= responded_at) = 0
