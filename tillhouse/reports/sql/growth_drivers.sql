-- Sales, buyers and ticket from January to September of each year.
-- uses: located_orders
SELECT year(order_date)::INT AS year, round(sum(total_amount) / 100000)::BIGINT / 10 AS sales_millions,
       count(*) AS sale_orders, count(DISTINCT account.customer_id) AS buyers,
       round(sum(total_amount) / (10 * count(*)))::BIGINT / 100 AS ticket_thousands,
       round(count(*) * 10 / nullif(count(DISTINCT account.customer_id), 0)) / 10 AS orders_per_buyer
FROM located_orders LEFT JOIN customer_account account ON account.customer_id = located_orders.customer_id
WHERE is_sale AND month(order_date) < 10
GROUP BY ALL
