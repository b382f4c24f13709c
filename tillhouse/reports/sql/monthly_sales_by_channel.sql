-- Sales by month and channel.
-- uses: located_orders
SELECT strftime(order_date, '%Y-%m') AS year_month, channel,
       round(sum(sales_amount) / 10000)::BIGINT / 100 AS sales_millions, count(*) FILTER (is_sale) AS sale_orders,
       round(sum(total_amount) FILTER (is_sale) / count(*) FILTER (is_sale))::BIGINT::DOUBLE AS ticket_amount
FROM located_orders GROUP BY ALL
