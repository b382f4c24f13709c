-- The ranked bars for every period and channel.
-- uses: filter_choices, mart_sales_kpi, mart_order_status, mart_payment_kpi, mart_session_mix
WITH views AS (SELECT * FROM filter_choices WHERE province = 'Todas'),
bars (period, channel, breakdown, member, value) AS (
    SELECT period, channel, 'province', province, sales_amount::DOUBLE
    FROM filter_choices LEFT JOIN mart_sales_kpi USING (period, channel, province) WHERE province <> 'Todas'
    UNION ALL SELECT period, channel, 'status', status_description, orders
    FROM views JOIN mart_order_status USING (period, channel, province)
    UNION ALL SELECT period, channel, 'payment_method', payment_method, failed_share
    FROM views JOIN mart_payment_kpi USING (period, channel) WHERE payment_method <> 'Todos'
    UNION ALL SELECT period, channel, if(breakdown = 'Origen', 'source', 'device'), label, sessions
    FROM views JOIN mart_session_mix USING (period)
)
SELECT *, rank() OVER (PARTITION BY period, channel, breakdown ORDER BY ifnull(value, 0) DESC, member)::INT AS position
FROM bars
