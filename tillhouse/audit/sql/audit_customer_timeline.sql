-- Activity that does not fit its customer or address.
SELECT 'order_after_signup' AS rule, order_id AS offender_id, 'customer_id' AS field
FROM sales_order JOIN customer_account USING (customer_id) WHERE order_date < created_at
UNION SELECT 'session_after_signup', session_id, 'customer_id'
FROM web_session JOIN customer_account USING (customer_id) WHERE started_at < created_at
UNION SELECT 'inactive_has_no_recent_order', customer_id, 'customer_id'
FROM sales_order JOIN customer_account account USING (customer_id)
WHERE account.status = 'I' AND order_date >= DATE '2025-07-03'
UNION SELECT 'address_before_order', order_id, 'billing_address_id'
FROM sales_order JOIN address ON address_id = billing_address_id WHERE created_at > order_date
UNION SELECT 'address_before_order', order_id, 'shipping_address_id'
FROM sales_order JOIN address ON address_id = shipping_address_id WHERE created_at > order_date
