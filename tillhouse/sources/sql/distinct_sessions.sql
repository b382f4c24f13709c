-- Each session once, with its source and device resolved. known_id is its customer if that has an account.
-- uses: code_members
SELECT DISTINCT visit.*, account.customer_id AS known_id,
       coalesce(origin.member_key, -1) AS traffic_source_key,
       coalesce(origin.code, 'unknown') AS source_code,
       coalesce(origin.description, 'Desconocido') AS source_label,
       coalesce(gadget.member_key, -1) AS device_key,
       coalesce(gadget.description, 'Desconocido') AS device_label
FROM web_session visit
LEFT JOIN customer_account account ON account.customer_id = visit.customer_id
LEFT JOIN code_members origin ON origin.list_name = 'dim_traffic_source' AND origin.code = visit.source
LEFT JOIN code_members gadget ON gadget.list_name = 'dim_device' AND gadget.code = visit.device
