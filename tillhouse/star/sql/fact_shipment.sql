-- The shipments of loaded orders, with their order's keys.
-- uses: timed_shipments, fact_sales_order
SELECT shipment_id, order_id, order_date_key, strftime(shipped_at, '%Y%m%d')::INT AS shipped_date_key,
       strftime(delivered_at, '%Y%m%d')::INT AS delivered_date_key, channel_key, store_key, province_key, carrier,
       status AS shipment_status, hours_to_ship, days_to_deliver,
       (tenths_to_door * 0.1)::DECIMAL(10, 1) AS days_order_to_door
FROM timed_shipments JOIN fact_sales_order USING (order_id)
