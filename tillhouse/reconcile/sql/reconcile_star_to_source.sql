-- The star's totals beside the sources'.
-- uses: fact_sales_order, fact_sales_order_item, fact_payment, fact_shipment, fact_web_session, fact_nps_response
WITH in_star (check_name, value) AS (
    SELECT 'sales_amount', ifnull(sum(sales_amount), 0) FROM fact_sales_order
    UNION ALL SELECT 'sales_order', count(*) FROM fact_sales_order
    UNION ALL SELECT 'sales_order_item', count(*) FROM fact_sales_order_item
    UNION ALL SELECT 'payment', count(*) FROM fact_payment
    UNION ALL SELECT 'shipment', count(*) FROM fact_shipment
    UNION ALL SELECT 'web_session', count(*) FROM fact_web_session
    UNION ALL SELECT 'nps_response', count(*) FROM fact_nps_response
    UNION ALL SELECT 'orders_without_province', count(*) FILTER (province_key < 0) FROM fact_sales_order
    UNION ALL SELECT 'orders_without_customer', count(*) FILTER (customer_key < 0) FROM fact_sales_order
    UNION ALL SELECT 'anonymous_sessions', count(*) FILTER (customer_key < 0) FROM fact_web_session
    UNION ALL SELECT 'anonymous_responses', count(*) FILTER (customer_key < 0) FROM fact_nps_response
    UNION ALL
    SELECT 'unbalanced_orders', count(*) FROM fact_sales_order header
    WHERE subtotal <> (SELECT sum(line_total) FROM fact_sales_order_item line WHERE line.order_id = header.order_id)
),
in_sources (check_name, value) AS (
    SELECT 'sales_amount', ifnull(sum(total_amount) FILTER (status IN ('PAID', 'FULFILLED')), 0) FROM sales_order
    UNION ALL SELECT 'sales_order', count(*) FROM sales_order
    UNION ALL SELECT 'sales_order_item', count(*) FROM sales_order_item
    UNION ALL SELECT 'payment', count(*) FROM payment
    UNION ALL SELECT 'shipment', count(*) FROM shipment
    UNION ALL SELECT 'web_session', count(*) FROM web_session
    UNION ALL SELECT 'nps_response', count(*) FROM nps_response
)
SELECT check_name, in_star.value::DECIMAL(22, 2) AS star_value, in_sources.value::DECIMAL(22, 2) AS source_value
FROM in_star LEFT JOIN in_sources USING (check_name)
