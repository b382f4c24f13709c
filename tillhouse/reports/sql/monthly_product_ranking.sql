-- Each month's products by revenue.
-- uses: monthly_product_sales
SELECT year_month, (1 + count(*) FILTER (rival.revenue > own.revenue))::INT AS revenue_rank, own.product, own.units,
       round(own.revenue / 10000)::BIGINT / 100 AS revenue_millions,
       round(own.revenue * 100000 / nullif(sum(rival.revenue) * 100, 0))::BIGINT / 10 AS share_pct
FROM monthly_product_sales own JOIN monthly_product_sales rival USING (year_month)
GROUP BY year_month, own.product, own.units, own.revenue
