-- Monthly figures straight from the sources.
-- uses: distinct_orders, distinct_lines, distinct_sessions, distinct_responses
WITH sales AS (SELECT *, strftime(order_date, '%Y-%m') AS year_month FROM distinct_orders WHERE is_sale),
turnover AS (SELECT year_month, count(*) AS orders, sum(total_amount) AS amount FROM sales GROUP BY ALL),
visits AS (
    SELECT strftime(started_at, '%Y-%m') AS year_month, count(DISTINCT customer_id) AS customers,
           count(*) - count(customer_id) AS anonymous
    FROM distinct_sessions GROUP BY ALL
),
scores AS (
    SELECT strftime(responded_at, '%Y-%m') AS year_month, round(sum(points) * 10 / count(*))::BIGINT / 10 AS nps
    FROM distinct_responses GROUP BY ALL
),
revenues AS (
    SELECT year_month, name, sum(line_total) AS revenue
    FROM sales JOIN distinct_lines USING (order_id) JOIN product USING (product_id) GROUP BY ALL
),
best AS (SELECT year_month, first(name ORDER BY revenue DESC, name) AS name FROM revenues GROUP BY ALL)
SELECT year_month, ifnull(turnover.orders, 0) AS orders,
       ifnull(round(amount / 100000)::BIGINT, 0) / 10 AS sales_millions,
       ifnull(round(amount / (100 * turnover.orders))::BIGINT, 0) / 10 AS ticket_thousands,
       ifnull(customers, 0) AS customers, ifnull(anonymous, 0) AS anonymous_sessions, ifnull(nps, 0) AS nps,
       ifnull(name, '-') AS top_product
FROM turnover FULL JOIN scores USING (year_month) LEFT JOIN visits USING (year_month) LEFT JOIN best USING (year_month)
