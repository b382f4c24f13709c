-- Each product's sales in each month.
-- uses: sold_lines
SELECT strftime(order_date, '%Y-%m') AS year_month, product, sum(quantity)::BIGINT AS units, sum(line_total) AS revenue
FROM sold_lines GROUP BY ALL
