-- Online NPS beside the transit time of the same month.
-- uses: monthly_nps_by_channel, mart_delivery_kpi
SELECT year_month, responses, nps AS online_nps, delivered_shipments, avg_days_to_deliver
FROM monthly_nps_by_channel scores
LEFT JOIN mart_delivery_kpi transit ON period = year_month AND transit.channel = 'Todos' AND province = 'Todas'
WHERE scores.channel = 'ONLINE'
