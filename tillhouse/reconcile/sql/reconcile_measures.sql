-- Each channel's measures beside their formulas.
-- uses: fact_sales_order, fact_nps_response
WITH sides (channel_key, check_name, measure_value, formula_value, tolerance) AS (
    SELECT channel_key, 'orders', sum(sale_count)::DOUBLE, count(*) FILTER (is_sale)::DOUBLE, 0.5
    FROM fact_sales_order GROUP BY channel_key
    UNION ALL
    SELECT channel_key, 'ticket', sum(ticket_amount) / count(ticket_amount),
           sum(sales_amount) / nullif(sum(sale_count), 0), 0.01
    FROM fact_sales_order GROUP BY channel_key
    UNION ALL
    SELECT channel_key, 'net_sales', sum(sales_net_amount),
           sum(sales_amount) - sum(if(is_sale, tax_amount, NULL)), 0.005
    FROM fact_sales_order GROUP BY channel_key
    UNION ALL
    SELECT channel_key, 'nps', sum(nps_points) / count(nps_id),
           sum(is_promoter - is_detractor) * 100 / count(nps_id), 0.0001
    FROM (SELECT DISTINCT channel_key FROM fact_sales_order) LEFT JOIN fact_nps_response USING (channel_key)
    GROUP BY channel_key
)
SELECT ['ONLINE', 'OFFLINE'][channel_key] AS channel, check_name, measure_value, formula_value,
       (abs(measure_value - formula_value) < tolerance) IS TRUE AS passed
FROM sides
