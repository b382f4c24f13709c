-- The headline figures for all time.
-- uses: located_orders, distinct_sessions, distinct_responses
SELECT round(ifnull(sum(total_amount), 0) / 100000)::BIGINT / 10 AS sales_millions,
       round(ifnull(sum(sales_net_amount), 0) / 100000)::BIGINT / 10 AS net_sales_millions,
       round(ifnull(sum(subtotal), 0) / 100000)::BIGINT / 10 AS subtotal_millions,
       round(ifnull(sum(tax_amount), 0) / 100000)::BIGINT / 10 AS tax_millions,
       round(ifnull(sum(shipping_fee), 0) / 100000)::BIGINT / 10 AS shipping_millions,
       count(*) AS sale_orders,
       round(sum(total_amount) / (100 * count(*)))::BIGINT / 10 AS ticket_thousands,
       round(sum(sales_net_amount) / (100 * count(*)))::BIGINT / 10 AS net_ticket_thousands,
       (SELECT round(count(DISTINCT known_id) / 10) / 100 FROM distinct_sessions) AS active_users_thousands,
       (SELECT round(sum(points) * 10 / count(*))::BIGINT / 10 FROM distinct_responses WHERE channel IS NOT NULL) AS nps
FROM located_orders WHERE is_sale
