-- Who has used each address that is not a store's.
SELECT DISTINCT *
FROM (SELECT customer_id, unnest([billing_address_id, shipping_address_id]) AS address_id FROM sales_order)
WHERE address_id > 1000
