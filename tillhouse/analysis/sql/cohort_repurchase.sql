-- Each cohort's buyers by months since sign-up.
-- uses: located_orders
WITH members AS (
    SELECT customer_id, created_at, strftime(created_at, '%Y-%m') AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM customer_account
),
sales AS (
    SELECT *, date_trunc('month', order_date) > min(order_date) OVER (PARTITION BY customer_id) AS is_repeat
    FROM located_orders WHERE is_sale
)
SELECT cohort_month, date_diff('month', created_at, order_date)::INT AS months_since_signup, cohort_size,
       count(DISTINCT customer_id) AS buyers, count(DISTINCT customer_id) FILTER (is_repeat) AS repeat_buyers,
       count(*) AS sale_orders, sum(total_amount)::DECIMAL(22, 2) AS sales_amount,
       round(count(DISTINCT customer_id) * 10000 / cohort_size) / 10000 AS buyer_share
FROM sales JOIN members USING (customer_id)
GROUP BY cohort_month, months_since_signup, cohort_size
