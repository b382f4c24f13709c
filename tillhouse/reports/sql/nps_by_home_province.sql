-- Online NPS by home province beside that province's delivery time.
-- uses: distinct_responses, dim_customer, delivery_time_by_province
SELECT province_name AS province, count(*) AS responses, round(sum(points) * 10 / count(*))::BIGINT / 10 AS nps,
       max(avg_days_order_to_door) AS avg_days_order_to_door
FROM distinct_responses
JOIN dim_customer USING (customer_id)
LEFT JOIN delivery_time_by_province times ON times.province = province_name
WHERE channel_id = 1 AND province_name IS NOT NULL
GROUP BY province_name
