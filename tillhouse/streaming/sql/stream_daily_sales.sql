-- The daily sales once all orders have arrived.
-- uses: routed_orders
SELECT order_date::DATE AS order_day, channel, province, count(*) AS orders_total,
       count(*) FILTER (is_sale) AS sale_orders, sum(if(is_sale, total_amount, 0))::DECIMAL(22, 2) AS sales_amount,
       sum(if(is_sale, total_amount - tax_amount, 0))::DECIMAL(22, 2) AS sales_net_amount
FROM routed_orders WHERE channel IS NOT NULL GROUP BY ALL
