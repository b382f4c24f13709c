-- Amounts that do not add up.
-- uses: distinct_lines
SELECT 'line_total' AS rule, order_item_id AS offender_id
FROM sales_order_item WHERE abs(quantity * unit_price::DECIMAL(22, 2) - discount_amount - line_total) > 0.01
UNION SELECT 'list_price', order_item_id
FROM sales_order_item JOIN product USING (product_id) WHERE unit_price <> list_price
UNION SELECT 'one_line_per_product', min(order_item_id)
FROM distinct_lines GROUP BY order_id, product_id HAVING count(*) > 1
UNION SELECT 'order_has_items', order_id FROM sales_order ANTI JOIN sales_order_item USING (order_id)
UNION SELECT 'subtotal', order_id
FROM sales_order LEFT JOIN (SELECT order_id, sum(line_total) AS lines FROM distinct_lines GROUP BY ALL) USING (order_id)
WHERE abs(ifnull(lines, 0) - subtotal) > 0.01
UNION SELECT 'tax', order_id FROM sales_order WHERE abs(round(subtotal * 0.21, 2) - tax_amount) > 0.01
UNION SELECT 'order_total', order_id
FROM sales_order WHERE abs(subtotal + tax_amount + shipping_fee - total_amount) > 0.01
