-- The marts' totals beside the facts'.
-- uses: mart_sales_kpi, mart_order_status, mart_sales_product, mart_customer_kpi, mart_session_mix, mart_nps_kpi
-- uses: mart_nps_group, mart_delivery_kpi, mart_payment_kpi
-- uses: fact_sales_order, fact_sales_order_item, fact_payment, fact_shipment, fact_web_session, fact_nps_response
WITH cells AS (
    SELECT *, 'sales' AS check_name, sales_amount::DECIMAL(22, 2) AS value FROM mart_sales_kpi
    UNION ALL BY NAME SELECT *, 'sale_orders' AS check_name, sale_orders AS value FROM mart_sales_kpi
    UNION ALL BY NAME SELECT *, 'months_sum' AS check_name, sales_amount AS value FROM mart_sales_kpi
    UNION ALL BY NAME SELECT *, 'statuses' AS check_name, orders AS value FROM mart_order_status
    UNION ALL BY NAME SELECT *, 'products' AS check_name, sales_line_amount AS value FROM mart_sales_product
    UNION ALL BY NAME SELECT *, 'active_users' AS check_name, active_users AS value FROM mart_customer_kpi
    UNION ALL BY NAME SELECT *, 'sessions' AS check_name, sessions AS value FROM mart_session_mix
    UNION ALL BY NAME SELECT *, 'nps' AS check_name, nps::DECIMAL(22, 2) AS value FROM mart_nps_kpi
    UNION ALL BY NAME SELECT *, 'nps_groups' AS check_name, responses AS value FROM mart_nps_group
    UNION ALL BY NAME SELECT *, 'deliveries' AS check_name, delivered_shipments AS value FROM mart_delivery_kpi
    UNION ALL BY NAME SELECT *, 'payments' AS check_name, payments AS value FROM mart_payment_kpi
),
in_marts AS (
    SELECT check_name, sum(value)::DECIMAL(22, 2) AS mart_value
    FROM cells
    WHERE period_type = if(check_name = 'months_sum', 'month', 'total') AND ifnull(channel, 'Todos') = 'Todos'
      AND ifnull(province, 'Todas') = 'Todas' AND ifnull(payment_method, 'Todos') = 'Todos'
      AND ifnull(breakdown, 'Origen') = 'Origen'
    GROUP BY check_name
),
in_facts (check_name, value) AS (
    SELECT unnest(['sales', 'months_sum']), total FROM (SELECT sum(sales_amount) AS total FROM fact_sales_order)
    UNION ALL SELECT 'sale_orders', count(ticket_amount) FROM fact_sales_order
    UNION ALL SELECT 'statuses', count(*) FROM fact_sales_order
    UNION ALL SELECT 'products', sum(sales_line_total) FROM fact_sales_order_item
    UNION ALL SELECT 'active_users', count(DISTINCT active_customer_key) FROM fact_web_session
    UNION ALL SELECT 'sessions', count(*) FROM fact_web_session
    UNION ALL SELECT 'nps', round(sum(nps_points) * 10 / count(*))::BIGINT * 0.1 FROM fact_nps_response
    UNION ALL SELECT 'nps_groups', count(*) FROM fact_nps_response
    UNION ALL SELECT 'deliveries', count(*) FILTER (shipment_status = 'DELIVERED') FROM fact_shipment
    UNION ALL SELECT 'payments', count(*) FROM fact_payment
)
SELECT check_name, mart_value, value::DECIMAL(22, 2) AS star_value, (mart_value = value) IS TRUE AS passed
FROM in_facts LEFT JOIN in_marts USING (check_name)
