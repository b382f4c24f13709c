-- The all-province cells of the sales mart.
-- uses: mart_sales_kpi
SELECT period, channel, COLUMNS('^sales_(net_)?amount$'), sale_orders, COLUMNS('^ticket_')
FROM mart_sales_kpi WHERE province = 'Todas'
