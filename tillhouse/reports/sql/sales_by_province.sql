-- Sales by destination province.
-- uses: located_orders
SELECT province, round(sum(sales_amount) / 10000)::BIGINT / 100 AS sales_millions,
       round(sum(sales_amount) * 100000 / (SELECT nullif(sum(sales_amount) * 100, 0) FROM located_orders))::BIGINT / 10
           AS share_pct
FROM located_orders GROUP BY province
