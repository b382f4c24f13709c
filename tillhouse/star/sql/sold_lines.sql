-- The lines of loaded sales whose product exists.
-- uses: located_orders, distinct_lines
SELECT order_date, channel, province, name AS product, category_id, quantity, line_total
FROM distinct_lines JOIN located_orders USING (order_id) JOIN product USING (product_id)
WHERE is_sale
