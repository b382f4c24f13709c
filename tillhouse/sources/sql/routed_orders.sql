-- Each order with its destination, and whether it is carried out of its store.
-- uses: distinct_orders, destinations
SELECT distinct_orders.*, shipping_tariff,
       coalesce(province_name, 'Desconocida') AS province,
       coalesce(store.address_id = shipping_address_id, false) AS is_carry_out
FROM distinct_orders LEFT JOIN store USING (store_id) LEFT JOIN destinations USING (shipping_address_id)
