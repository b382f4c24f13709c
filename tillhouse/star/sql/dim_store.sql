-- The stores that lie in a known province, in the order of their ids, and the online shop.
SELECT rank() OVER (ORDER BY store_id)::INT AS store_key, store_id, store.name, city,
       province.name AS province_name, true AS is_physical
FROM store JOIN address USING (address_id) JOIN province USING (province_id)
UNION ALL BY NAME
SELECT -1 AS store_key, 'Tienda online (sin tienda física)' AS name, false AS is_physical
