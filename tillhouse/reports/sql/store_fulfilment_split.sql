-- Each store's orders by how they left it.
-- uses: routed_orders
SELECT store_id, name AS store_name, count(*) AS orders, count(*) FILTER (is_carry_out) AS carried_away,
       count(*) FILTER (NOT is_carry_out) AS shipped,
       round(count(*) FILTER (NOT is_carry_out) * 10000 / count(*)) / 10000 AS shipped_share
FROM routed_orders JOIN store USING (store_id)
WHERE channel_id = 2
GROUP BY ALL
