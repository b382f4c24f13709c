-- The loaded orders with their keys and measures.
-- uses: located_orders, distinct_lines, dim_customer, dim_store, dim_province
SELECT order_id, strftime(order_date, '%Y%m%d')::INT AS order_date_key, ifnull(customer_key, -1) AS customer_key,
       channel_id AS channel_key, ifnull(store_key, -1) AS store_key, ifnull(province_key, -1) AS province_key,
       order_status_key, payment_method_key, is_sale, len(quantities) AS item_lines,
       list_sum(quantities)::BIGINT AS units, subtotal, list_sum(discounts)::DECIMAL(12, 2) AS discount_amount,
       tax_amount, shipping_fee, total_amount, sales_amount, is_sale::INT AS sale_count, sales_net_amount,
       if(is_sale, sales_amount, NULL) AS ticket_amount, if(is_sale, sales_net_amount, NULL) AS ticket_net_amount
FROM located_orders
JOIN (SELECT order_id, list(quantity) AS quantities, list(discount_amount) AS discounts
      FROM distinct_lines GROUP BY ALL) USING (order_id)
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_store USING (store_id)
LEFT JOIN (SELECT * FROM dim_province WHERE province_key > 0) USING (province_id)
