-- Online sales given to the containing session that started last.
-- uses: distinct_orders, distinct_sessions
WITH attributed AS (
    SELECT DISTINCT ON (order_id) order_id, total_amount, session_id
    FROM distinct_orders JOIN distinct_sessions USING (customer_id)
    WHERE channel_id = 1 AND is_sale AND order_date BETWEEN started_at AND ifnull(ended_at, order_date)
    ORDER BY order_id, started_at DESC, session_id DESC
),
visits AS (
    SELECT session_id, source_code, count(order_id) AS sales, sum(total_amount) AS amount
    FROM distinct_sessions LEFT JOIN attributed USING (session_id) GROUP BY ALL
)
SELECT source_code AS source, count(*) AS sessions, count(amount) AS converting_sessions, sum(sales)::BIGINT AS orders,
       ifnull(sum(amount), 0)::DECIMAL(22, 2) AS sales_amount,
       round(count(amount) * 10000 / count(*)) / 10000 AS conversion_share
FROM visits GROUP BY ALL
