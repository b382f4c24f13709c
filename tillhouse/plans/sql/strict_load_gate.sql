-- Each table's defects, counted on its rows as they stand.
WITH entries (table_name, row_id, lacks_status, moments) AS (
    SELECT 'sales_order', order_id, false, [order_date] FROM sales_order
    UNION ALL SELECT 'customer_account', customer_id, ifnull(status, '') NOT IN ('A', 'I'), [] FROM customer_account
    UNION ALL SELECT 'sales_order_item', order_item_id, false, [] FROM sales_order_item
    UNION ALL SELECT 'payment', payment_id, status IS NULL, [paid_at] FROM payment
    UNION ALL SELECT 'shipment', shipment_id, status IS NULL, [shipped_at, delivered_at] FROM shipment
    UNION ALL SELECT 'web_session', session_id, false, [started_at] FROM web_session
    UNION ALL SELECT 'nps_response', nps_id, false, [responded_at] FROM nps_response
),
marked AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, row_id) > 1 OR (
        table_name = 'sales_order' AND row_id IN (SELECT order_id FROM payment GROUP BY ALL HAVING count(*) > 1)
    ) AS is_repeated
    FROM entries
),
gated (table_name) AS (
    SELECT unnest(['customer_account', 'sales_order', 'sales_order_item', 'payment', 'shipment', 'web_session',
                   'nps_response'])
),
defects AS (
    SELECT table_name, count(DISTINCT row_id) FILTER (is_repeated) AS duplicate_keys,
           count(*) FILTER (lacks_status) AS missing_required,
           count(*) FILTER (list_min(moments) < DATE '2024-01-01' OR list_max(moments) >= DATE '2025-11-01')
               AS outside_calendar
    FROM gated LEFT JOIN marked USING (table_name) GROUP BY ALL
)
SELECT *, greatest(duplicate_keys, missing_required, outside_calendar) = 0 AS accepted FROM defects
