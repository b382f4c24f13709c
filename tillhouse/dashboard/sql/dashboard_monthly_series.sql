-- The monthly charts of every province.
-- uses: dashboard_scorecard, mart_delivery_kpi
SELECT period, province, period LIKE '2025-%' AS is_selected,
       max(sales_value) FILTER (channel = 'ONLINE') AS online_sales,
       max(sales_value) FILTER (channel = 'OFFLINE') AS offline_sales,
       max(sales_value) FILTER (channel = 'Todos') AS total_sales,
       max(nps) FILTER (channel = 'ONLINE') AS online_nps, max(nps) FILTER (channel = 'OFFLINE') AS offline_nps,
       max(active_users) AS active_users, max(avg_days_to_deliver) FILTER (channel = 'Todos') AS avg_days_to_deliver
FROM dashboard_scorecard LEFT JOIN mart_delivery_kpi USING (period, channel, province)
WHERE tax_included AND period LIKE '%-%'
GROUP BY period, province
