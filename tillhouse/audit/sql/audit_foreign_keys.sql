-- Pointers that lead nowhere.
WITH targets (parent, missing_id) AS (
    SELECT 'province', province_id FROM province
    UNION ALL SELECT 'category', category_id FROM product_category
    UNION ALL SELECT 'product', product_id FROM product
    UNION ALL SELECT 'store', store_id FROM store
    UNION ALL SELECT 'customer', customer_id FROM customer_account
    UNION ALL SELECT 'address', address_id FROM address
    UNION ALL SELECT 'order', order_id FROM sales_order
    UNION ALL SELECT 'channel', unnest([1, 2])
),
pointers (field, offender_id, parent, missing_id) AS (
    SELECT 'address.province_id', address_id, 'province', province_id FROM address
    UNION ALL SELECT 'product.category_id', product_id, 'category', category_id FROM product
    UNION ALL SELECT 'product_category.parent_id', category_id, 'category', parent_id FROM product_category
    UNION ALL SELECT 'store.address_id', store_id, 'address', address_id FROM store
    UNION ALL SELECT 'sales_order.billing_address_id', order_id, 'address', billing_address_id FROM sales_order
    UNION ALL SELECT 'sales_order.shipping_address_id', order_id, 'address', shipping_address_id FROM sales_order
    UNION ALL SELECT 'sales_order.customer_id', order_id, 'customer', customer_id FROM sales_order
    UNION ALL SELECT 'sales_order.store_id', order_id, 'store', store_id FROM sales_order
    UNION ALL SELECT 'sales_order.channel_id', order_id, 'channel', channel_id FROM sales_order
    UNION ALL SELECT 'sales_order_item.product_id', order_item_id, 'product', product_id FROM sales_order_item
    UNION ALL SELECT 'sales_order_item.order_id', order_item_id, 'order', order_id FROM sales_order_item
    UNION ALL SELECT 'payment.order_id', payment_id, 'order', order_id FROM payment
    UNION ALL SELECT 'shipment.order_id', shipment_id, 'order', order_id FROM shipment
    UNION ALL SELECT 'web_session.customer_id', session_id, 'customer', customer_id FROM web_session
    UNION ALL SELECT 'nps_response.customer_id', nps_id, 'customer', customer_id FROM nps_response
    UNION ALL SELECT 'nps_response.channel_id', nps_id, 'channel', channel_id FROM nps_response
)
SELECT DISTINCT 'fk:' || field AS rule, offender_id, missing_id
FROM pointers ANTI JOIN targets USING (parent, missing_id)
WHERE missing_id IS NOT NULL
