-- Days from order to door by destination province.
-- uses: timed_shipments
SELECT province, count(*) AS delivered_shipments,
       round(sum(tenths_to_door) / count(tenths_to_door))::BIGINT / 10 AS avg_days_order_to_door,
       trunc(round(quantile_cont(tenths_to_door * 10, 0.9)) / 10)::BIGINT / 10 AS p90_days_order_to_door
FROM timed_shipments WHERE status = 'DELIVERED' GROUP BY ALL
