-- The direction of each year-over-year change.
-- uses: mart_growth
SELECT sort_order, kpi, change, change_unit,
       CASE WHEN change IS NULL OR abs(change) <= 1 THEN 'stable' ELSE if(change > 0, 'up', 'down') END AS trend
FROM mart_growth
