-- Loaded orders by status.
-- uses: located_orders
SELECT status AS status_code, count(*) AS orders, round(sum(total_amount) / 10000)::BIGINT / 100 AS amount_millions,
       round(count(*) * 1000 / (SELECT count(*) FROM located_orders)) / 10 AS orders_pct
FROM located_orders GROUP BY status
