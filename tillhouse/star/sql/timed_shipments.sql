-- The shipments of loaded orders. A tenth of an hour has 6 minutes, and a tenth of a day 144.
-- uses: located_orders, distinct_shipments
SELECT parcel.*, channel, province,
       (round(date_diff('minute', order_date, shipped_at) / 6)::BIGINT * 0.1)::DECIMAL(10, 1) AS hours_to_ship,
       (round(date_diff('minute', shipped_at, delivered_at) / 144)::BIGINT * 0.1)::DECIMAL(10, 1) AS days_to_deliver,
       round(date_diff('minute', order_date, delivered_at) / 144)::BIGINT AS tenths_to_door
FROM distinct_shipments parcel JOIN located_orders USING (order_id)
