-- Each loaded order once for every cell that it belongs to.
-- uses: located_orders, period_members
SELECT located_orders.* EXCLUDE (channel, province), period_type, period, channels.channel, provinces.province
FROM located_orders
JOIN period_members ON year_month = strftime(order_date, '%Y-%m'),
unnest([located_orders.channel, 'Todos']) channels (channel),
unnest([located_orders.province, 'Todas']) provinces (province)
