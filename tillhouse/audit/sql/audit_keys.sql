-- Values that stand on several rows although they should be unique.
WITH entries (rule, value, row_id) AS (
    SELECT 'pk:province', province_id::VARCHAR, province_id FROM province
    UNION ALL SELECT 'pk:product_category', category_id, category_id FROM product_category
    UNION ALL SELECT 'pk:product', product_id, product_id FROM product
    UNION ALL SELECT 'pk:store', store_id, store_id FROM store
    UNION ALL SELECT 'pk:customer_account', customer_id, customer_id FROM customer_account
    UNION ALL SELECT 'pk:address', address_id, address_id FROM address
    UNION ALL SELECT 'pk:sales_order', order_id, order_id FROM sales_order
    UNION ALL SELECT 'pk:sales_order_item', order_item_id, order_item_id FROM sales_order_item
    UNION ALL SELECT 'pk:payment', payment_id, payment_id FROM payment
    UNION ALL SELECT 'pk:shipment', shipment_id, shipment_id FROM shipment
    UNION ALL SELECT 'pk:web_session', session_id, session_id FROM web_session
    UNION ALL SELECT 'pk:nps_response', nps_id, nps_id FROM nps_response
    UNION ALL SELECT 'unique:customer_account.email', ifnull(email, ''), customer_id FROM customer_account
    UNION ALL SELECT 'unique:product.sku', sku, product_id FROM product
    UNION ALL SELECT 'unique:province.code', code, province_id FROM province
)
SELECT rule, min(row_id) AS offender_id, count(*) AS occurrences FROM entries GROUP BY rule, value HAVING count(*) > 1
