-- Declined orders, and whether a sale followed within a week.
-- uses: located_orders
WITH failures AS (
    SELECT method, total_amount, EXISTS (
        SELECT 1 FROM located_orders retry
        WHERE retry.customer_id = declined.customer_id AND retry.is_sale AND retry.order_date > declined.order_date
          AND retry.order_date <= declined.order_date + INTERVAL 168 HOUR
    ) AS recovered
    FROM located_orders declined WHERE payment_status = 'FAILED'
)
SELECT method AS method_code, count(*) AS failed_orders, count(*) FILTER (recovered) AS recovered_orders,
       sum(total_amount)::DECIMAL(22, 2) AS failed_amount,
       sum(if(recovered, 0, total_amount))::DECIMAL(22, 2) AS lost_amount,
       round(count(*) FILTER (recovered) * 10000 / count(*)) / 10000 AS recovered_share
FROM failures GROUP BY ALL
