-- The shipment with the lowest id of each order.
SELECT DISTINCT ON (order_id) * FROM shipment ORDER BY order_id, shipment_id
