-- The sorted times of each cell, whose quantiles are estimated.
-- uses: deliveries
SELECT carriers.carrier, provinces.province, list(seconds ORDER BY seconds) AS times
FROM deliveries,
unnest([ifnull(deliveries.carrier, 'Desconocido'), 'Todos']) carriers (carrier),
unnest([deliveries.province, 'Todas']) provinces (province)
GROUP BY ALL
