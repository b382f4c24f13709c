-- Each order priced from its lines.
-- uses: routed_orders, distinct_lines, campaign_order_tags
WITH offers AS (
    SELECT order_id, if(campaign = 'hot_sale', 0.20, 0.15) AS rate, campaign <> 'black_friday' AS ships_free
    FROM campaign_order_tags JOIN routed_orders USING (order_id)
    WHERE channel_id = 1 AND campaign IN ('hot_sale', 'cyber_monday', 'black_friday')
),
baskets AS (
    SELECT order_id, ships_free, sum(round(gross * ifnull(rate, 0), 2)) AS discount, sum(gross) - discount AS net
    FROM (SELECT order_id, quantity * list_price::DECIMAL(22, 2) AS gross
          FROM distinct_lines JOIN product USING (product_id))
    LEFT JOIN offers USING (order_id)
    GROUP BY order_id, ships_free
),
charges AS (
    SELECT order_id, discount, net, round(net::DECIMAL(22, 2) * 0.21, 2) AS tax, total_amount AS booked,
           CASE WHEN ships_free OR is_carry_out OR net >= 45000 THEN 0 ELSE shipping_tariff END AS fee
    FROM baskets JOIN routed_orders USING (order_id)
)
SELECT order_id, discount::DECIMAL(22, 2) AS discount_amount, net::DECIMAL(22, 2) AS subtotal,
       tax::DECIMAL(22, 2) AS tax_amount, fee::DECIMAL(22, 2) AS shipping_fee,
       (net + tax + fee)::DECIMAL(22, 2) AS total_amount, (booked - net - tax - fee)::DECIMAL(22, 2) AS difference
FROM charges
