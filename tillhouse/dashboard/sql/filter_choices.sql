-- Every combination of period, channel and province that the filters offer.
-- uses: mart_sales_kpi
WITH periods AS (
    SELECT DISTINCT period_type, period, (SELECT list(DISTINCT province) FROM mart_sales_kpi) AS provinces
    FROM mart_sales_kpi
)
SELECT *, unnest(['Todos', 'ONLINE', 'OFFLINE']) AS channel
FROM (SELECT period_type, period, unnest(provinces) AS province FROM periods)
