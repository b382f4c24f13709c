-- The addresses that lie in a known province.
SELECT address_id AS shipping_address_id, province_id, name AS province_name, shipping_tariff
FROM address JOIN province USING (province_id)
