-- Each response with the latest delivery that lies a week or more before it.
-- uses: distinct_responses, deliveries
SELECT DISTINCT ON (nps_id) nps_id, score, points, province, seconds / 86400 AS days
FROM distinct_responses JOIN deliveries USING (customer_id, channel_id)
WHERE responded_at::DATE - delivered_at::DATE >= 7
ORDER BY nps_id, delivered_at DESC, shipment_id DESC
