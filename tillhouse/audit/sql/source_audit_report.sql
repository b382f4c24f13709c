-- Each rule's verdict, with its five lowest offenders.
-- uses: rule_violations
WITH rules (section, rule) AS (
    SELECT 'integrity', 'pk:' || unnest([
        'province', 'product_category', 'product', 'store', 'customer_account', 'address', 'sales_order',
        'sales_order_item', 'payment', 'shipment', 'web_session', 'nps_response'])
    UNION ALL SELECT 'integrity', 'unique:' || unnest(['customer_account.email', 'product.sku', 'province.code'])
    UNION ALL SELECT 'integrity', 'fk:' || unnest([
        'product_category.parent_id', 'product.category_id', 'store.address_id', 'address.province_id',
        'sales_order.customer_id', 'sales_order.channel_id', 'sales_order.store_id', 'sales_order.billing_address_id',
        'sales_order.shipping_address_id', 'sales_order_item.order_id', 'sales_order_item.product_id',
        'payment.order_id', 'shipment.order_id', 'web_session.customer_id', 'nps_response.customer_id',
        'nps_response.channel_id'])
    UNION ALL SELECT 'integrity', 'domain:' || unnest([
        'customer_account.status', 'product.status', 'address.country_code', 'sales_order.status',
        'sales_order.currency_code', 'payment.method', 'payment.status', 'shipment.status'])
    UNION ALL SELECT 'integrity', unnest(['score_range', 'positive_quantity', 'ascii_email'])
    UNION ALL SELECT 'amounts', unnest([
        'line_total', 'list_price', 'one_line_per_product', 'order_has_items', 'subtotal', 'tax', 'order_total'])
    UNION ALL SELECT 'lifecycle', unnest([
        'store_matches_channel', 'carry_out_has_no_shipping', 'online_not_to_store', 'shipping_tariff',
        'paid_online_has_shipment', 'exactly_one_payment', 'at_most_one_shipment', 'state_combination',
        'payment_fields', 'payment_amount', 'method_for_channel', 'paid_after_order', 'store_payment_immediate',
        'shipment_fields'])
    UNION ALL SELECT 'time', unnest([
        'nothing_after_snapshot', 'order_in_period', 'session_end_after_start', 'store_hours', 'order_after_signup',
        'session_after_signup', 'inactive_has_no_recent_order', 'address_before_order', 'address_single_owner',
        'order_within_session', 'survey_after_fulfilment'])
)
SELECT rule, section, count(offender_id) = 0 AS passed, count(offender_id) AS violations,
       nullif(array_to_string(min(offender_id, 5), ', '), '') AS examples
FROM rules LEFT JOIN rule_violations USING (rule)
GROUP BY rule, section
