-- Customers who have been idle for too long.
WITH activity AS (
    SELECT customer_id, max(order_date) AS last_order_at, ifnull(max(order_date), created_at) AS idle_since
    FROM customer_account LEFT JOIN sales_order USING (customer_id) GROUP BY customer_id, created_at
)
SELECT customer_id, if(last_order_at IS NULL, 'never_ordered', 'no_recent_order') AS reason, last_order_at,
       (DATE '2025-09-30' - idle_since::DATE)::INT AS idle_days
FROM activity
WHERE date_diff('second', idle_since, TIMESTAMP '2025-09-30 23:59:59') > 86400 * if(last_order_at IS NULL, 180, 120)
