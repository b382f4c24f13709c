-- The headline cards for every choice of filters.
-- uses: filter_choices, mart_sales_kpi, mart_customer_kpi, mart_nps_kpi
SELECT period, channel, province, unnest([true, false]) AS tax_included,
       unnest([sales_amount, sales_net_amount]) AS sales_value, sale_orders,
       unnest([ticket_amount, ticket_net_amount]) AS ticket_value, active_users, nps
FROM filter_choices
LEFT JOIN mart_sales_kpi USING (period, channel, province)
LEFT JOIN mart_customer_kpi USING (period)
LEFT JOIN mart_nps_kpi USING (period, channel)
