-- Each code with the number of source rows that carry it.
-- uses: code_members, distinct_orders, distinct_payments, distinct_sessions
WITH uses (list_name, code) AS (
    SELECT 'dim_channel', channel FROM distinct_orders
    UNION ALL SELECT 'dim_order_status', status FROM distinct_orders
    UNION ALL SELECT 'dim_payment_method', method FROM distinct_payments
    UNION ALL SELECT 'dim_traffic_source', source_code FROM distinct_sessions
    UNION ALL SELECT 'dim_device', if(device_key = -1, 'unknown', device) FROM distinct_sessions
)
SELECT code_members.*,
       CASE list_name WHEN 'dim_order_status' THEN code IN ('PAID', 'FULFILLED') END AS is_sale,
       CASE list_name WHEN 'dim_traffic_source' THEN code = 'ads' END AS is_paid,
       coalesce(times, 0) AS source_rows
FROM code_members LEFT JOIN (SELECT list_name, code, count(*) AS times FROM uses GROUP BY ALL) USING (list_name, code)
