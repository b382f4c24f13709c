-- Every session with its keys.
-- uses: distinct_sessions, dim_customer
SELECT session_id, strftime(started_at, '%Y%m%d')::INT AS date_key,
       ifnull(dim_customer.customer_key, -1) AS customer_key,
       traffic_source_key, device_key, distinct_sessions.customer_id IS NOT NULL AS is_logged_in,
       epoch(ended_at - started_at)::BIGINT AS duration_seconds, dim_customer.customer_key AS active_customer_key
FROM distinct_sessions LEFT JOIN dim_customer USING (customer_id)
