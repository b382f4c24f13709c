-- Each order once.
SELECT DISTINCT *,
       coalesce(status IN ('PAID', 'FULFILLED'), false) AS is_sale,
       CASE channel_id WHEN 1 THEN 'ONLINE' WHEN 2 THEN 'OFFLINE' END AS channel
FROM sales_order
