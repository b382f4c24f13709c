-- Failed payments by method.
-- uses: located_orders
SELECT payment_method, count(*) AS payments,
       round(count(*) FILTER (payment_status = 'FAILED') * 1000 / count(*)) / 10 AS failed_pct
FROM located_orders GROUP BY ALL
