-- Every sold product in every month with orders.
-- uses: mart_sales_kpi, mart_sales_product
WITH grid AS (
    SELECT period, channel, province, unnest((SELECT list(DISTINCT product) FROM mart_sales_product)) AS product
    FROM mart_sales_kpi WHERE (period_type, channel, province) = ('month', 'Todos', 'Todas')
)
SELECT period, product, period LIKE '2025-%' AS is_selected, units, sales_line_amount, rank_in_period, share_of_period
FROM grid LEFT JOIN mart_sales_product USING (period, channel, province, product)
