-- Each shipment once.
SELECT DISTINCT * FROM shipment
