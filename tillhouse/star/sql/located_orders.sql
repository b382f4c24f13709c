-- The loaded orders, with their payment and the province that they were sent to.
-- uses: order_verdicts, distinct_payments, destinations, code_members
SELECT placed.*, payment_id, method, paid.status AS payment_status, amount, paid_at, cancelled_at, refunded_at,
       province_id, coalesce(province_name, 'Desconocida') AS province,
       state.member_key AS order_status_key, state.description AS status_description,
       means.member_key AS payment_method_key, means.description AS payment_method,
       if(is_sale, total_amount, 0)::DECIMAL(12, 2) AS sales_amount,
       if(is_sale, total_amount - tax_amount, 0)::DECIMAL(12, 2) AS sales_net_amount
FROM order_verdicts placed
JOIN distinct_payments paid USING (order_id)
LEFT JOIN destinations USING (shipping_address_id)
JOIN code_members state ON state.list_name = 'dim_order_status' AND state.code = placed.status
JOIN code_members means ON means.list_name = 'dim_payment_method' AND means.code = method
WHERE reason IS NULL
