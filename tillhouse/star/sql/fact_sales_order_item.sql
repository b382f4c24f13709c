-- The lines of loaded orders whose product exists, with their order's keys.
-- uses: fact_sales_order, distinct_lines, dim_product
SELECT order_item_id, order_id, order_date_key, product_key, customer_key, channel_key, store_key, province_key,
       order_status_key, is_sale, quantity, unit_price, distinct_lines.discount_amount, line_total,
       (line_total * sale_count)::DECIMAL(12, 2) AS sales_line_total
FROM distinct_lines JOIN fact_sales_order USING (order_id) JOIN dim_product USING (product_id)
